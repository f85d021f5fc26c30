"""The operators applied to whole tables.

Each job is ``job(spark, source_dir)`` over the Parquet tables ``documents``, ``pages`` or ``embeddings``
in ``source_dir`` and returns its full result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.exact_dedup import exact_duplicates
from starmart.llm.fill_in_middle import fill_in_middle, restored
from starmart.llm.jaccard_join import similar_documents
from starmart.llm.language_id import identify, train
from starmart.llm.line_templates import drop_recurring_lines
from starmart.llm.mixing import mix
from starmart.llm.packing import packed_documents
from starmart.llm.personal_data import KINDS as PERSONAL_KINDS
from starmart.llm.personal_data import personal_spans
from starmart.llm.repeated_passages import drop_repeated_passages
from starmart.llm.resampling import resample
from starmart.llm.secret_scan import KINDS as SECRET_KINDS
from starmart.llm.secret_scan import secret_spans
from starmart.llm.url_filter import filter_urls
from starmart.llm.vector_search import top_k

SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def document_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document of each text stays, and how many share it."""
    return exact_duplicates(table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources takes from each document, beside its source's target."""
    sizes, parts = mix(table(spark, source_dir, "documents"), SOURCE_WEIGHTS)
    taken = parts.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    return sizes.join(taken, "doc_id", "left").fillna(0, ["taken"])


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the lines that an earlier one has, variable fields aside."""
    cleaned = drop_recurring_lines(table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", "text")


def _joined(spans: str) -> Column:
    one = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, one), ",")


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, kinds), F.sha2(_joined("base"), 256).alias("base_sha256"), _joined("spans").alias("spans")
    )


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in each document: counts of the plain ones, their digest, and all spans."""
    return _span_report(secret_spans(table(spark, source_dir, "documents")), SECRET_KINDS)


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in each document: counts of the certain ones, their digest, and all spans."""
    return _span_report(personal_spans(table(spark, source_dir, "documents")), PERSONAL_KINDS)


def held_out(doc_id: str = "doc_id") -> Column:
    """The quarter of all documents that language models never learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of each document, learned from the labels of those that are not held out."""
    docs = table(spark, source_dir, "documents")
    found = identify(docs, train(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, by the longest rule that fits or else by its characters."""
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict")) for r, v in URL_RULES.items()]))
    return filter_urls(table(spark, source_dir, "pages"), spark.range(1).select(rules.alias("r")).select("r.*"))


def document_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1,024."""
    return packed_documents(table(spark, source_dir, "documents"))


def document_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents connected by 85% common four-word shingles."""
    return similar_documents(table(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth vector with all others."""
    return top_k(table(spark, source_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def documents_to_fill_in(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document's form with its middle moved to the end: cuts, and digests of the new and the restored text."""
    found = fill_in_middle(table(spark, source_dir, "documents"))
    back = restored(F.col("output"), F.col("form"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2(back, 256).alias("restored_sha256"),
    )


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weights, scores and ranks of a draw that prefers documents resembling the texts of ``benchmark``."""
    return resample(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more that an earlier one has."""
    found = drop_repeated_passages(table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
