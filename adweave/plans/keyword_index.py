"""Keyword index jobs: parse crawls, build and preview the six lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators import keywords as kw
from adweave.operators.expansion import KeywordIndex
from adweave.operators.neighbors import keyword_neighbors
from adweave.operators.ordering import top_per_group
from adweave.plans.common import out_dir, table
from adweave.sinks.tables import TableSet, new_version, write_parquet
from adweave.sources.records import check_sources, csv_records

INDEX_TABLES = ["kw_app", "kw_norm", "app_kw", "kw_heat", "kwid_kw", "kw_kwid"]
# Key columns of each lookup table, in key order.
INDEX_KEYS = {
    "kw_app": ["kwid", "app"], "kw_norm": ["kwid"], "app_kw": ["app"],
    "kw_heat": ["kwid"], "kwid_kw": ["kwid"], "kw_kwid": ["kw"],
}


def search_result_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.parse_search_results(table(spark, data_dir, "searches"))


def search_result_quarantine(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    root = out_dir(spark, "search_result_quarantine", output)
    write_parquet(kw.search_result_quarantine(table(spark, data_dir, "searches")), f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def keyword_app_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keyword_app_counts(search_result_parse(spark, data_dir))


def keyword_norms(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keyword_norms(keyword_app_counts(spark, data_dir)).select("kwid", "apps", "norm")


def app_keyword_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.app_keyword_sets(keyword_app_counts(spark, data_dir))


def keyword_heat(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keyword_heat(table(spark, data_dir, "heat_hints"))


def keyword_name_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keyword_name_by_id(table(spark, data_dir, "keywords"))


def keyword_id_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return kw.keyword_id_by_name(table(spark, data_dir, "keywords"))


def heat_hint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    hints = table(spark, data_dir, "heat_hints")
    return kw.heat_hint_audit(hints, table(spark, data_dir, "keywords"), kw.keyword_heat(hints))


def index_frames(searches: DataFrame, keywords: DataFrame, heat_hints: DataFrame) -> dict:
    """The six lookup tables as DataFrames (not yet written)."""
    kw_app = kw.keyword_app_counts(kw.parse_search_results(kw.check_two_fields(searches)))
    return {
        "kw_app": kw_app,
        "kw_norm": kw.keyword_norms(kw_app).select("kwid", "apps", "norm"),
        "app_kw": kw.app_keyword_sets(kw_app),
        "kw_heat": kw.keyword_heat(heat_hints),
        "kwid_kw": kw.keyword_name_by_id(keywords),
        "kw_kwid": kw.keyword_id_by_name(keywords),
    }


def build_index(spark: SparkSession, searches: DataFrame, keywords: DataFrame,
                heat_hints: DataFrame, index_root: str) -> str:
    """Write the six tables as a new version and commit it once all are written.

    ``kw_app`` is written first and the tables derived from it read it back,
    so the crawls are parsed once.  Tables are ranged by key and sorted
    inside their files, so a point lookup opens one file.
    """
    store = TableSet(spark, index_root)
    version = new_version()
    frames = index_frames(searches, keywords, heat_hints)
    store.write(version, "kw_app", frames["kw_app"].repartitionByRange("kwid", "app").sortWithinPartitions("kwid", "app"))
    kw_app = store.read("kw_app", version)
    frames["kw_norm"] = kw.keyword_norms(kw_app).select("kwid", "apps", "norm")
    frames["app_kw"] = kw.app_keyword_sets(kw_app)
    for name in INDEX_TABLES[1:]:
        store.write(version, name, frames[name].repartitionByRange(*INDEX_KEYS[name]).sortWithinPartitions(*INDEX_KEYS[name]))
    store.commit(version, INDEX_TABLES)
    return version


def load_index(spark: SparkSession, index_root: str, version: str | None = None) -> KeywordIndex:
    store = TableSet(spark, index_root)
    if version is None:
        version = store.latest()[0]
    t = {name: store.read(name, version) for name in INDEX_TABLES}
    return KeywordIndex(t["kw_app"], t["kw_norm"], t["kw_heat"], t["kwid_kw"], t["kw_kwid"], t["app_kw"])


def build_index_from_dir(spark: SparkSession, data_dir: str, index_root: str | None = None) -> tuple[str, str]:
    root = out_dir(spark, "keyword_index", index_root)
    version = build_index(spark, table(spark, data_dir, "searches"), table(spark, data_dir, "keywords"),
                          table(spark, data_dir, "heat_hints"), root)
    return root, version


def checked_sources(spark: SparkSession, files: dict[str, str], output: str) -> DataFrame:
    """Check CSV source files before an index build: one row per source, refused if any record has not two fields.

    The bad records are written to ``<output>/bad_records``, the check to ``<output>/sources``.
    """
    records = csv_records(spark, files)
    write_parquet(records, f"{output}/records")
    records = spark.read.parquet(f"{output}/records")
    write_parquet(records.filter("fields <> 2").select("source", "fields", "line"), f"{output}/bad_records")
    write_parquet(check_sources(records, list(files)), f"{output}/sources")
    return spark.read.parquet(f"{output}/sources")


def build_index_from_files(spark: SparkSession, files: dict[str, str], index_root: str, output: str) -> str:
    """Build the index from CSV files of ``searches``, ``keywords`` and ``heat_hints``, and return its version.

    All records are checked before any is used.  With a refused file nothing is built, and the previous index stays.
    """
    refused = checked_sources(spark, files, output).filter("not accepted").orderBy("source").collect()
    if refused:
        raise ValueError("; ".join(f"{r['source']}: {r['bad_records']} of {r['records']} records have not two fields" for r in refused))
    long = {r["source"] for r in spark.read.parquet(f"{output}/records").filter("lines > 1").select("source").distinct().collect()}

    def fields(source: str, second: str) -> DataFrame:
        # Only files that need it are read whole by one task.
        return (spark.read.schema(f"kwid string, {second} string").option("escape", '"').option("nullValue", "\0")
                .option("multiLine", source in long).csv(files[source]))

    searches = fields("searches", "applist").withColumn("crawled_at", F.lit(None).cast("timestamp"))
    hints = fields("heat_hints", "hint").withColumn("hint", F.col("hint").try_cast("long"))
    return build_index(spark, searches, fields("keywords", "kw"), hints, index_root)


def keyword_index_build(spark: SparkSession, data_dir: str, index_root: str | None = None) -> DataFrame:
    """Build and commit the index; one row per written table with its row count."""
    root, version = build_index_from_dir(spark, data_dir, index_root)
    store = TableSet(spark, root)
    counts = None
    for name in INDEX_TABLES:
        c = store.read(name, version).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("index_table"), "rows")
        counts = c if counts is None else counts.unionByName(c)
    return counts


def _render(c: str, dtype: str):
    col = F.col(c)
    if dtype.startswith("array"):
        return F.array_join(col, "|")
    return col.cast("string")


def index_preview(index: KeywordIndex, limit: int = 10) -> DataFrame:
    """First ``limit`` rows of each lookup table in key order, key and value as text."""
    frames = {"kw_app": index.kw_app, "kw_norm": index.kw_norm, "app_kw": index.app_kw,
              "kw_heat": index.kw_heat, "kwid_kw": index.kwid_kw, "kw_kwid": index.kw_kwid}
    out = None
    for name in INDEX_TABLES:
        df = frames[name]
        keys = INDEX_KEYS[name]
        types = dict(df.dtypes)
        others = [c for c in df.columns if c not in keys]
        row = df.select(F.concat_ws(",", *[F.col(k) for k in keys]).alias("key"),
                        F.concat_ws(",", *[_render(c, types[c]) for c in others]).alias("value"),
                        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)])
        top = top_per_group(row.withColumn("index_table", F.lit(name)), ["index_table"],
                            [F.asc(f"_k{i}") for i in range(len(keys))], limit)
        part = top.select("index_table", "position", "key", "value")
        out = part if out is None else out.unionByName(part)
    return out


def keyword_index_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    frames = index_frames(table(spark, data_dir, "searches"), table(spark, data_dir, "keywords"),
                          table(spark, data_dir, "heat_hints"))
    return index_preview(KeywordIndex(frames["kw_app"], frames["kw_norm"], frames["kw_heat"],
                                      frames["kwid_kw"], frames["kw_kwid"], frames["app_kw"]))


def all_keyword_neighbors(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    kw_app = keyword_app_counts(spark, data_dir)
    return keyword_neighbors(kw_app, kw.keyword_norms(kw_app), top)
