"""Queries that run each corpus operator with its production settings on a full table in ``data_dir``.

Where an operator's output is as large as the corpus, the query returns a digest of it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    crc32,
    element_at,
    expr,
    lit,
    sha2,
    size,
)

from hoistway.llm import (
    filter_audit,
    licences,
    main_text,
    minhash,
    packing,
    quality,
    repeated_spans,
    sentence_pieces,
    sharding,
    similar_vectors,
    token_store,
    url_filter,
)
from hoistway.llm.frames import raw_bytes
from hoistway.llm.tokenizing import resolve_vocabulary_path
from hoistway.llm.url_filter import ALLOW, BLOCK
from hoistway.storage.folders import WorkFolder

URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)

# Maps each audited filter to the SQL predicate under which it removes a document.
FILTERS = {
    "A": "n_words < 100",
    "B": "100 * n_distinct_words < 80 * n_words",
    "C": "100 * n_capitals > 10 * n_chars",
    "D": "has_markup",
    "E": "is_copy",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, and report the matching rule."""
    return url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        url_filter.create_rules_df(spark, URL_RULES),
    )


def sentence_piece_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, digests of its token ids and decoded text, and the bytes its tokens span."""
    model_file = resolve_vocabulary_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = sentence_pieces.encode(
        read_table(spark, data_dir, "documents"), model_file, round_trip=True
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        (element_at("bounds", -1) - element_at("bounds", 1))
        .cast("long")
        .alias("n_spanned_bytes"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and perplexity, and whether it passes the quality filters."""
    return quality.evaluate_quality(read_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether it is the group's representative."""
    return minhash.find_near_duplicates(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text with a labeller trained on a sample of the pages."""
    pages = read_table(spark, data_dir, "pages")
    return main_text.extract_main_text(pages, main_text.fit_labeller(pages))


def licence_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences each document mentions and how restrictive they are."""
    return licences.scan_licences(read_table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links within its label, its group, and whether it is the representative."""
    return similar_vectors.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    return packing_layout(read_table(spark, data_dir, "documents"), tokenizer_dir)


def packing_layout(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Pack documents into 4096-token sequences and return the layout, with a checksum in place of each chunk's ids.

    If ``output_dir`` is given, the sequences are also written there. It must not already exist.
    """
    chunks = packing.chunk_documents(
        documents, resolve_vocabulary_path("word_bpe_49k.json", tokenizer_dir), end_id=2
    )
    report_cols = [
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    ]
    if output_dir is None:
        return packing.pack(chunks.select(report_cols))
    packed = packing.pack(chunks)
    packing.assemble_sequences(packed, pad_id=0).write.parquet(output_dir)
    return packed.select(*report_cols, "sequence_id", "offset")


def token_store_digests(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store, read them back via the index, and return their offsets and checksums."""
    folder = folder or WorkFolder(spark, "tokens").path
    tokenizer_file = resolve_vocabulary_path("byte_bpe_50k.json", tokenizer_dir)
    token_store.write_tokens(
        read_table(spark, data_dir, "documents"), folder, tokenizer_file, end_id=0
    )
    stored = token_store.read_tokens(token_store.read_doc_ids(spark, folder), folder)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def repeated_span_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the remaining text."""
    deduplicated = repeated_spans.remove_repeats(
        read_table(spark, data_dir, "documents")
    )
    num_spans = size("spans").cast("long")
    digest = sha2("kept_bytes", 256)
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the total and labelled documents removed by each of the ``FILTERS``, per language and filter order."""
    label_conditions = {
        "good_lost": col("quality") == 1,
        "toxic_lost": col("toxic") == 1,
    }
    labels_by_doc = read_table(spark, data_dir, "labels").groupBy("doc_id")
    label_flags = labels_by_doc.agg(
        *(
            bool_or(condition).alias(name)
            for name, condition in label_conditions.items()
        )
    )
    features = filter_audit.extract_text_features(
        read_table(spark, data_dir, "documents"), "lang"
    )
    failures = {name: expr(condition) for name, condition in FILTERS.items()}
    losses = {name: col(name) for name in label_conditions}
    return filter_audit.audit_filters(
        features.join(label_flags, "doc_id", "left"), failures, col("lang"), losses
    )


def balanced_shards(
    spark: SparkSession, data_dir: str, num_shards: int = 24
) -> DataFrame:
    """Assign documents to shards of equal byte size, with a checksum of each text after sharding.

    Changing the shard count moves every boundary, so ``grown_shard`` is always null.
    """
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), num_shards
    )
    return assigned.select(
        "doc_id",
        "size",
        crc32(raw_bytes("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
