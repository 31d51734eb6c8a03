"""Index documents read into a flat catalog, and their stated totals."""

import json

from quarry.plans.index_documents import load_index


def _document(path, entries, total):
    stats = {"total_taps": total, "categories": {"climate": total}, "total_records": 7 * total}
    path.write_text(json.dumps({"version": "1", "taps": entries, "stats": stats}, indent=2))


def test_entries_and_totals(spark, tmp_path):
    entry = {"id": "cl01", "namespace": "a", "category": "climate", "tags": ["x"], "created": "2025-01-02", "updated": "soon", "metrics": {"records": 7}}
    folder = tmp_path / "documents"
    folder.mkdir()
    _document(folder / "a.json", [entry, entry], 2)
    _document(folder / "b.json", [entry, {**entry, "maintainers": [{"github": "m"}, {"github": None}]}], 3)
    rows = sorted(load_index(spark, str(folder), str(tmp_path / "wrong")).collect(), key=lambda r: r.maintainers is not None)
    assert [r.maintainers for r in rows] == [None, ["m", None]]
    assert str(rows[0].created) == "2025-01-02" and rows[0].updated is None and rows[0].frequency is None and rows[0].records == 7
    wrong = spark.read.parquet(str(tmp_path / "wrong")).collect()
    assert [(r.file.rsplit("/", 1)[1], r.stated.entries, r.found.entries) for r in wrong] == [("b.json", 3, 2)]
