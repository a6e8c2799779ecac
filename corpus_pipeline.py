"""Pipeline from raw documents to token ids: quality filter, two dedup passes, mixing and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the table directory. All but the
last return the ``documents`` columns; from the mixing stage onward, rows also have a ``position``.
Every stage processes the full text without truncation, drops any extra input columns, and returns
an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.llm import jobs
from namepulse.llm.mixing import MixPlan
from namepulse.llm.simhash import drop_near_duplicates
from namepulse.llm.suffix_dedup import remove_duplicate_substrings
from namepulse.sources.workspace import Workspace

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _select_document_columns(rows: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the ``documents`` columns, recomputing ``n_chars`` in case the text has changed."""
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(
        *COLUMNS, *extra_cols
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that the quality classifier rejects.

    Null text is scored as empty, and duplicate rows get the same prediction. If there are no
    labels, all documents are kept.
    """
    classifier = jobs.fit_classifier(docs, jobs.load(spark, sf_dir, "labels"))
    return (
        classifier.score(docs, keep=COLUMNS)
        .filter(F.col("predicted") == 1)
        .select(*COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the document with the smallest id.

    Exact duplicate rows are also removed. Documents with null text or no words form one cluster.
    """
    return drop_near_duplicates(docs.select(*COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings that occur in an earlier document, and drop documents left empty.

    Null text becomes empty, and documents that were already empty are kept. Rows with the same id
    are not deduplicated against each other, and null ids sort last.
    """
    deduped_df = remove_duplicate_substrings(
        docs, whole_characters=True, keep=["doc_id", "lang", "source"]
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_bytes"))
    )
    return _select_document_columns(
        retained_df.withColumn("text", F.col("kept").cast("string"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix the sources in blocks, returning one row per document chunk with its word ``position``.

    Documents with null text or no words are dropped, a null source is treated as its own source,
    and duplicate rows are sampled separately.
    """
    docs = docs.select(*COLUMNS)
    return _select_document_columns(
        MixPlan.plan(docs, jobs.repeating_weights).apply(docs), "position"
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, digests of the ids and decoded text, and ``position``.

    Null text produces no ids, and duplicate rows are encoded separately.
    """
    passthrough_cols = [name for name in ("doc_id", "position") if name in docs.columns]
    return jobs.token_digests(docs, passthrough_cols, keep_ids=True)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order on ``documents``, materializing each stage's output as Parquet."""
    workspace = Workspace(spark, "corpus")
    docs = jobs.load_repartitioned(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = workspace.save(stage(spark, docs, sf_dir), name)
        workspace.discard(docs)
        docs = result
    return docs
