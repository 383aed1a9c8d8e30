"""Run each operator on a corpus directory, reporting digests instead of texts and token ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cardscreen.llm.decontamination import find_contamination
from cardscreen.llm.documents import read_table, spread, clean_text
from cardscreen.llm.language_id import fit_language_model, identify_languages
from cardscreen.llm.licenses import scan_licenses
from cardscreen.llm.near_duplicates import cluster_near_duplicates
from cardscreen.llm.packing import pack_documents
from cardscreen.llm.quality import evaluate_quality
from cardscreen.llm.secret_patterns import PATTERNS
from cardscreen.llm.secret_scan import LIVE, find_secrets
from cardscreen.llm.sharding import stored_size, write_shards
from cardscreen.llm.url_filter import (
    ALLOW,
    BLOCK,
    JUNK_RULES,
    evaluate_urls,
    site_rules,
)
from cardscreen.storage.scratch import scratch_path

# Site allow/block rules for the crawl, as (verdict, host, path).
SITE_POLICY = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``ids_crc32`` to packed chunks and move the large ``token_ids`` column to the end."""
    checksum = crc32("token_ids").alias("ids_crc32")
    columns = [checksum if name == "token_ids" else name for name in chunks.columns]
    return chunks.select(*columns, "token_ids")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Pack the documents into 4096-token sequences and report the position of each chunk."""
    return with_checksums(
        pack_documents(read_table(spark, corpus_dir, "documents"))
    ).drop("token_ids")


def shard_manifest(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Shuffle the documents into 24 shards of equal row counts and list the rows written."""
    shards = write_shards(
        read_table(spark, corpus_dir, "documents"), scratch_path(spark, "shards")
    )
    return shards.select("record.doc_id", "record.text", "shard", "slot").select(
        "doc_id",
        stored_size().alias("size"),
        crc32(clean_text().cast("binary")).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Evaluate each page's URL against the site policy, falling back to the junk rules."""
    rules = [*site_rules(SITE_POLICY), *JUNK_RULES]
    return evaluate_urls(
        read_table(spark, corpus_dir, "pages"), rules
    ).withColumnRenamed("site", "rule")


def secret_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's secret counts per base kind and the spans of all its secrets.

    Spans of base kinds (patterns marked ``always``) cover the whole match, so an assignment's span
    starts at its keyword.
    """
    base_kinds = [pattern.kind for pattern in PATTERNS if pattern.always]
    all_kinds = lit([pattern.kind for pattern in PATTERNS])

    def filter_by(field: str, *values: str) -> Column:
        return F.filter("secrets", lambda secret: secret[field].isin(*values))

    def to_span(secret: Column) -> Column:
        start = when(secret.kind.isin(base_kinds), secret.match_start).otherwise(
            secret.start
        )
        rank = array_position(all_kinds, secret.kind)
        fields = {"start": start, "rank": rank, "end": secret.end, "kind": secret.kind}
        return struct(*[value.alias(name) for name, value in fields.items()])

    def format_spans(secrets: Column) -> Column:
        sorted_spans = sort_array(transform(secrets, to_span))
        formatted = transform(
            sorted_spans, lambda s: concat_ws(":", s.kind, s.start, s.end)
        )
        return array_join(formatted, ",")

    return find_secrets(read_table(spark, corpus_dir, "documents")).select(
        "doc_id",
        *[
            size(filter_by("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by("kind", *base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        format_spans(filter_by("verdict", LIVE)).alias("live_spans"),
    )


def license_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report the licenses each document declares and the known license sentences it matches."""
    matches = scan_licenses(spread(read_table(spark, corpus_dir, "documents")))
    return matches.withColumns(
        {c: array_join(c, ",") for c in ("licenses", "sentence_ids")}
    )


def contamination_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's 13-gram overlap with the benchmark: words and items matched."""
    docs, benchmark = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_predictions(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict every document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_table(spark, corpus_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_report(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's text counts, tokenizer metrics and quality filter result."""
    return evaluate_quality(read_table(spark, corpus_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Report each document's cluster and edge count, at 0.8 similarity on five-word shingles."""
    return cluster_near_duplicates(read_table(spark, corpus_dir, "documents"))
