"""Dataset index: flat catalog rows, discovery queries, manifest checks and category suggestions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import catalog as C
from quarry.sources.tables import read_table

ALLOWED_TYPES = ["VARCHAR", "INTEGER", "BIGINT", "DOUBLE", "BOOLEAN", "DATE", "TIMESTAMP", "GEOMETRY"]


def flatten(entries: DataFrame) -> DataFrame:
    """One flat row per dataset id (repeated entries count once); nested members pulled up."""
    one = entries.dropDuplicates(["id"])
    return one.select(
        "id", "namespace", "name", "description", "category", "tags",
        F.col("schedule.frequency").alias("frequency"),
        F.col("metrics.records").alias("records"),
        F.col("metrics.downloads").alias("downloads"),
        F.coalesce(F.size("maintainers"), F.lit(0)).cast("int").alias("maintainer_count"),
    )


def _entries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "registry_entries")


def catalog_flatten(spark: SparkSession, root: str) -> DataFrame:
    """One flat row per dataset id from the nested index entries."""
    return flatten(_entries(spark, root))


def catalog_search(spark: SparkSession, root: str, text: str = "water monthly") -> DataFrame:
    """Index entries containing every search term (case-insensitive, hyphen equals space)."""
    return C.search(flatten(_entries(spark, root)), text).select("id", "name")


def catalog_facet(spark: SparkSession, root: str, category: str | None = "climate",
                  geography: str | None = None) -> DataFrame:
    """Index entries of one category, optionally carrying a geography tag."""
    return C.facet(flatten(_entries(spark, root)), category, geography).select("id", "name", "category")


def catalog_stats(spark: SparkSession, root: str) -> DataFrame:
    """Datasets and records per category plus a grand-total row."""
    return C.stats(flatten(_entries(spark, root)))


def catalog_category_check(spark: SparkSession, root: str) -> DataFrame:
    """Each dataset id's two-letter prefix, its category name and whether the prefix is known."""
    ids = _entries(spark, root).select("id").distinct()
    return C.with_category(ids, read_table(spark, root, "category_codes")).select("id", "prefix", "category_name", "known")


def _fields(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "field_specs")


def catalog_field_search(spark: SparkSession, root: str, term: str = "mar") -> DataFrame:
    """Declared fields whose name contains a term, with their dataset, position and type."""
    f = _fields(spark, root)
    return f.filter(F.instr(F.lower("name"), term.lower()) > 0).select("dataset_id", "position", "name", "type")


def datasets_without_primary_key(spark: SparkSession, root: str) -> DataFrame:
    """Datasets whose declared fields name no primary key, with their field count."""
    g = _fields(spark, root).groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("field_count"), F.count_if(F.col("primary_key")).alias("keys"))
    return g.filter(F.col("keys") == 0).select("dataset_id", "field_count")


def declared_type_check(spark: SparkSession, root: str) -> DataFrame:
    """Declared fields whose type is missing or not one of the allowed type names."""
    f = _fields(spark, root)
    return f.filter(F.col("type").isNull() | ~F.col("type").isin(*ALLOWED_TYPES)).select(
        "dataset_id", "position", "name", "type")


# ------------------------------------------------------------------------ category suggestion
def _labelled(entries: DataFrame, codes: DataFrame) -> DataFrame:
    one = entries.dropDuplicates(["id"])
    text = F.concat_ws(" ", F.col("name"), F.col("description"), F.array_join(F.col("tags"), " "))
    tagged = C.with_category(one, codes).withColumn("text", F.lower(F.regexp_replace(text, "-", " ")))
    return tagged.select("id", "prefix", "known", "text")


def train_category_model(labelled: DataFrame, features: int = 1 << 14, iterations: int = 25):
    """Multinomial logistic regression over TF-IDF weighted words of name, description and tags.

    IDF weighting lets the words typical of a category outweigh the many one-off words of long
    descriptions. Fitting is a few distributed passes (tree aggregation of gradients); the fitted
    model is a small coefficient matrix shipped to every task.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StringIndexer

    stages = [
        StringIndexer(inputCol="prefix", outputCol="label"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=iterations, regParam=0.01),
    ]
    return Pipeline(stages=stages).fit(labelled)


def suggest(model, rows: DataFrame) -> DataFrame:
    """``id, suggested_code, score``: the most likely category code and its posterior probability."""
    from pyspark.ml.functions import vector_to_array

    labels = model.stages[0].labels
    scored = model.transform(rows)
    probs = vector_to_array(F.col("probability"))
    code = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    return scored.select("id", code.alias("suggested_code"), F.array_max(probs).alias("score"))


def suggest_categories(entries: DataFrame, codes: DataFrame) -> DataFrame:
    """Train on entries with a known id prefix and suggest a category for the others."""
    labelled = _labelled(entries, codes)
    model = train_category_model(labelled.filter("known"))
    return suggest(model, labelled.filter(~F.col("known")))


def catalog_category_suggest(spark: SparkSession, root: str) -> DataFrame:
    """Suggested category code and confidence for every index entry with an unknown id prefix."""
    return suggest_categories(_entries(spark, root), read_table(spark, root, "category_codes"))


_ONE = "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id) AS rn FROM registry_entries) WHERE rn = 1)"

CATALOG_FLATTEN_SQL = f"""
SELECT id, namespace, name, description, category, tags, schedule.frequency AS frequency, metrics.records AS records,
       metrics.downloads AS downloads, CAST(coalesce(len(maintainers), 0) AS INTEGER) AS maintainer_count
FROM {_ONE}
"""

CATALOG_SEARCH_SQL = f"""
WITH t AS (SELECT id, name, replace(lower(concat_ws(' ', name, description, category, array_to_string(tags, ' '))), '-', ' ') AS s
           FROM {_ONE})
SELECT id, name FROM t WHERE contains(s, 'water') AND contains(s, 'monthly')
"""

CATALOG_FACET_SQL = f"SELECT id, name, category FROM {_ONE} WHERE lower(category) = 'climate'"

CATALOG_STATS_SQL = f"""
SELECT category, false AS is_total, count(*) AS datasets, sum(metrics.records) AS total_records FROM {_ONE} GROUP BY category
UNION ALL
SELECT NULL, true, count(*), sum(metrics.records) FROM {_ONE}
"""

CATALOG_CATEGORY_CHECK_SQL = """
SELECT e.id, substr(e.id, 1, 2) AS prefix, c.name AS category_name, c.code IS NOT NULL AS known
FROM (SELECT DISTINCT id FROM registry_entries) e LEFT JOIN category_codes c ON c.code = substr(e.id, 1, 2)
"""

CATALOG_FIELD_SEARCH_SQL = "SELECT dataset_id, position, name, type FROM field_specs WHERE contains(lower(name), 'mar')"

DATASETS_WITHOUT_PRIMARY_KEY_SQL = """
SELECT dataset_id, count(*) AS field_count FROM field_specs GROUP BY dataset_id
HAVING count(*) FILTER (WHERE primary_key) = 0
"""

DECLARED_TYPE_CHECK_SQL = """
SELECT dataset_id, position, name, type FROM field_specs
WHERE type IS NULL OR type NOT IN ('VARCHAR', 'INTEGER', 'BIGINT', 'DOUBLE', 'BOOLEAN', 'DATE', 'TIMESTAMP', 'GEOMETRY')
"""
