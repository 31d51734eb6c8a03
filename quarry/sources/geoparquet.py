"""GeoParquet sink: executors write Parquet files whose footer carries the ``geo`` metadata.

Spark's own Parquet writer cannot add footer key/values, so this is a Python data source whose
Arrow writer runs inside each task (one file per task, written with pyarrow). Tasks write into a
hidden folder; the commit on the driver moves only the files of successful task attempts into
place, so readers never see a half-written file or a retried task's second copy.
"""

from __future__ import annotations

import json
import struct
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage

# WKB geometry type codes and their GeoParquet names (ISO codes; Z variants add 1000).
GEOMETRY_TYPE_NAMES = {
    1: "Point",
    2: "LineString",
    3: "Polygon",
    4: "MultiPoint",
    5: "MultiLineString",
    6: "MultiPolygon",
    7: "GeometryCollection",
}


def wkb_type_name(wkb: bytes) -> str | None:
    """GeoParquet name of a WKB geometry's type (e.g. 'Polygon Z'), or None."""
    if wkb is None or len(wkb) < 5:
        return None
    fmt = "<I" if wkb[0] == 1 else ">I"
    code = struct.unpack(fmt, wkb[1:5])[0]
    base = GEOMETRY_TYPE_NAMES.get(code % 1000)
    if base is None:
        return None
    return base + (" Z" if code // 1000 == 1 else "")


def geo_metadata(column: str, types: set[str]) -> dict:
    """The GeoParquet ``geo`` footer entry for one WKB geometry column."""
    return {
        "version": "1.1.0",
        "primary_column": column,
        "columns": {column: {"encoding": "WKB", "geometry_types": sorted(types)}},
    }


@dataclass
class _Written(WriterCommitMessage):
    path: str
    rows: int


class _GeoParquetWriter(DataSourceArrowWriter):
    """Tasks write into a hidden ``_pending-<job>`` folder; the driver's commit moves the files of
    successful task attempts into place and removes that folder, so a retried task never leaves
    a second copy of its rows visible."""

    def __init__(self, path: str, column: str, compression: str):
        self.path = path.rstrip("/")
        self.column = column
        self.compression = compression
        self.job = uuid.uuid4().hex[:12]

    def _fs(self):
        import pyarrow.fs as pafs

        return pafs.FileSystem.from_uri(self.path.replace("s3a://", "s3://", 1))

    def write(self, iterator):
        """Stream the task's Arrow batches into one file; the geometry types seen are added to the
        footer when the file is closed, so memory holds one batch at a time."""
        import pyarrow.parquet as pq

        fs, base = self._fs()
        pending = f"{base}/_pending-{self.job}"
        name = f"part-{self.job}-{uuid.uuid4().hex[:12]}.parquet"
        writer, rows, types = None, 0, set()
        try:
            for batch in iterator:
                if writer is None:
                    fs.create_dir(pending, recursive=True)
                    # No embedded Arrow schema: readers then take their schema metadata from the
                    # footer, where the final ``geo`` entry is written on close.
                    writer = pq.ParquetWriter(f"{pending}/{name}", batch.schema, filesystem=fs,
                                              compression=self.compression, store_schema=False)
                types.update(t for t in (wkb_type_name(v) for v in batch.column(self.column).to_pylist()) if t)
                writer.write_batch(batch)
                rows += batch.num_rows
            if writer is None:
                return _Written("", 0)
            writer.add_key_value_metadata({"geo": json.dumps(geo_metadata(self.column, types))})
        finally:
            if writer is not None:
                writer.close()
        return _Written(name, rows)

    def commit(self, messages):
        fs, base = self._fs()
        for m in messages:
            if m is not None and m.path:
                fs.move(f"{base}/_pending-{self.job}/{m.path}", f"{base}/{m.path}")
        self._clear(fs, base)

    def abort(self, messages):
        fs, base = self._fs()
        self._clear(fs, base)

    def _clear(self, fs, base):
        import pyarrow.fs as pafs

        pending = f"{base}/_pending-{self.job}"
        if fs.get_file_info(pending).type != pafs.FileType.NotFound:
            fs.delete_dir(pending)


class GeoParquetSource(DataSource):
    """``df.write.format("geoparquet").option("geometry", "geometry").save(path)``."""

    @classmethod
    def name(cls):
        return "geoparquet"

    def writer(self, schema, overwrite):
        return _GeoParquetWriter(self.options["path"], self.options.get("geometry", "geometry"),
                                 self.options.get("compression", "zstd"))


def write_geoparquet(df: DataFrame, path: str, geometry: str = "geometry") -> None:
    """Write ``df`` (with a WKB ``geometry`` column) as GeoParquet files under ``path``."""
    spark = df.sparkSession
    spark.dataSource.register(GeoParquetSource)
    df.write.format("geoparquet").mode("append").option("geometry", geometry).save(path)
