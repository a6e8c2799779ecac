"""Jobs that run each operator on the stored tables, all with the signature ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). A job returns one row per document
or page, with digests in place of texts and token ids, so that runs can be compared cheaply.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from namepulse.llm import importance, quality_rules, simhash, warc
from namepulse.llm.alignment import Alignment
from namepulse.llm.bpe import BpeTokenizer
from namepulse.llm.content_archive import ContentArchive, describe_pages
from namepulse.llm.frames import fold
from namepulse.llm.language_id import LanguageModel
from namepulse.llm.mixing import MixPlan
from namepulse.llm.pieces import tokenizer_file
from namepulse.llm.quality_classifier import QualityClassifier
from namepulse.llm.suffix_dedup import remove_duplicate_substrings
from namepulse.llm.token_shards import TokenStore
from namepulse.llm.tokenizer_pair import TokenizerPair
from namepulse.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from namepulse.sources.location import StoragePath
from namepulse.sources.workspace import Workspace

URL_RULES = (
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
STORE_TOKENIZER = "byte_bpe_50k.json"
EOS_TOKEN_ID = 0
WORD_TOKENIZER = "word_bpe_49k.json"
ALIGNED_TOKENIZERS = ("byte_bpe_50k.json", "piece_bpe_32k.model")
# The pages have no capture timestamp, so use a fixed one to keep the records reproducible.
CAPTURE_DATE = "1970-01-01T00:00:00Z"

# Below this many bytes per core, a table has too few input splits to keep all cores busy.
_BYTES_PER_CORE = 4 * 2**20
# Cast token ids to strings in slices, as each string takes about 60 bytes of executor heap.
_IDS_SPELLED_AT_ONCE = 2**18


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table, repartitioning it across all cores if small. Large tables are not shuffled."""
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        StoragePath(spark, data_dir) / f"{name}.parquet"
    ).size() < n_cores * _BYTES_PER_CORE
    df = load(spark, data_dir, name)
    return df.repartition(n_cores) if is_small else df


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from classifier training."""
    return fold("doc_id", 5) == 0


def fit_classifier(docs_df: DataFrame, labels_df: DataFrame) -> QualityClassifier:
    return QualityClassifier.fit(docs_df, labels_df.filter(~is_held_out()))


def repeating_weights(sources: list[str | None]) -> list[int]:
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def _join_token_ids(ids: Column) -> Column:
    """Join token ids into a space-separated decimal string, converting long arrays in slices."""
    slice_size = _IDS_SPELLED_AT_ONCE

    def join_with_spaces(values: Column) -> Column:
        return F.concat_ws(" ", values.cast("array<string>"))

    starts = F.sequence(F.lit(1), F.size(ids), F.lit(slice_size))
    slices = F.transform(
        starts, lambda start: join_with_spaces(F.slice(ids, start, slice_size))
    )
    return F.when(F.size(ids) > slice_size, join_with_spaces(slices)).otherwise(
        join_with_spaces(ids)
    )


def token_digests(
    docs_df: DataFrame, keep: Sequence[str] = ("doc_id",), keep_ids: bool = False
) -> DataFrame:
    """Encode and decode ``docs_df`` with the word tokenizer, and hash both results."""
    round_trip_df = BpeTokenizer(tokenizer_file(WORD_TOKENIZER)).round_trip(
        docs_df, keep=keep
    )
    return round_trip_df.select(
        *keep,
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(_join_token_ids(F.col("ids")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *(["ids"] if keep_ids else []),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to its similarity to blocked URLs."""
    pages_df = load(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages_df, URL_RULES).drop("url")


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in an earlier document, and summarize the result."""
    return remove_duplicate_substrings(
        load(spark, data_dir, "documents"), keep=["doc_id"]
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_store_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids, and read back each one's offset, length and checksum."""
    docs_df = load(spark, data_dir, "documents")
    path = Workspace(spark, "tokens").path("store")
    store = TokenStore.write(
        docs_df, path, tokenizer_file(STORE_TOKENIZER), EOS_TOKEN_ID
    )
    stored_df = store.read(packed=True)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, export them as WARC files, and summarize each record read back."""
    workspace = Workspace(spark, "web-archive")
    archive = ContentArchive(spark, workspace.path("archive"))
    archive.store_pages(load(spark, data_dir, "pages"), F.lit(CAPTURE_DATE))
    warc.write_files(archive.records(), workspace.path("warc"))
    return describe_pages(warc.read_files(spark, workspace.path("warc")))


def risk_controlled_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply rules calibrated for its language."""
    docs_df = load_repartitioned(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = Workspace(spark, "measures").save(
        quality_rules.with_quality_metrics(docs_df).drop("text")
    )
    labels_df = load(spark, data_dir, "labels")
    evaluated_df = quality_rules.Thresholds.calibrate(
        metrics_df, labels_df, "lang"
    ).apply(metrics_df, "lang")
    return evaluated_df.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "level"),
        F.array_join("broken_rules", ",").alias("broken_rules"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training without the holdout."""
    docs_df = load_repartitioned(spark, data_dir, "documents")
    scored_df = fit_classifier(docs_df, load(spark, data_dir, "labels")).score(
        docs_df, keep=["doc_id"]
    )
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        load_repartitioned(spark, data_dir, "documents")
    )
    fingerprint = simhash.simhash_to_hex(F.col("simhash")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words taken from each document when source weights cycle through 5, 2, 1."""
    return MixPlan.plan(
        load_repartitioned(spark, data_dir, "documents"), repeating_weights
    ).report()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    return token_digests(load_repartitioned(spark, data_dir, "documents"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on two thirds and holding out the rest."""
    docs_df = load_repartitioned(spark, data_dir, "documents")
    held_out = fold("doc_id", 3) == 1
    predictions_df = LanguageModel.fit(docs_df.filter(~held_out)).predict(
        docs_df, keep=["doc_id"]
    )
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens per document and score how typical the result is."""
    pair = TokenizerPair(*map(tokenizer_file, ALIGNED_TOKENIZERS))
    docs_df = load_repartitioned(spark, data_dir, "documents")
    return Alignment.of(docs_df, pair, keep=["doc_id"]).summarize().documents()


def benchmark_like_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's similarity to the benchmark texts, and rank the 5% sampled."""
    docs_df = load_repartitioned(spark, data_dir, "documents")
    target_df = load(spark, data_dir, "benchmark")
    return importance.resample(docs_df, target_df, keep=["doc_id"]).drop("n_words")
