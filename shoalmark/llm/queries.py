"""Auditable reports that run the corpus operators on full source tables with production settings.

Each report takes a Spark session and a source, like the library's other jobs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_position,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    try_sum,
    when,
    xxhash64,
)

from shoalmark.llm.batches import select_valid_texts
from shoalmark.llm.cells import CosineSearchConfig
from shoalmark.llm.embedding_dedup import find_similar_vectors
from shoalmark.llm.exact_dedup import find_exact_duplicates
from shoalmark.llm.filter_audit import audit_filter_orders, count_filter_failures
from shoalmark.llm.mixing import (
    assign_cyclic_weights,
    compute_document_sizes,
    schedule_mix,
    compute_source_targets,
)
from shoalmark.llm.near_dedup import find_near_duplicates
from shoalmark.llm.packing import (
    assemble_sequences,
    tokenise_and_chunk,
    assign_chunks_to_sequences,
)
from shoalmark.llm.personal_data import DISCOVERED_KIND, SEED_RULES, find_personal_data
from shoalmark.llm.piece_codec import encode_documents
from shoalmark.llm.quality import score_quality
from shoalmark.llm.repeated_spans import WordRepeatSearchConfig, remove_repeated_spans
from shoalmark.llm.secret_scan import BASE_RULES, FORMAT_RULES, find_secrets
from shoalmark.llm.tokens import resolve_vocabulary_path
from shoalmark.llm.url_filter import (
    DomainRule,
    validate_rules,
    classify_urls,
    mine_rules,
    parse_urls,
)
from shoalmark.llm.vector_codes import (
    encode_vectors,
    quantize_embeddings,
    train_codebooks,
)
from shoalmark.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    prepare_for_skew_join,
)
from shoalmark.sources import Workspace, load, materialize
from shoalmark.sources.scratch import get_checkpoint_folder
from shoalmark.streaming.feeds import read_table_stream

SITE_RULES = (
    DomainRule("allow", "org", "/"),
    DomainRule("block", "example.org", "/es/"),
    DomainRule("block", "example.org", "/en/1"),
    DomainRule("allow", "com", "/fr/"),
    DomainRule("block", "com", "/de/"),
)
PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048
PADDING, END_OF_DOCUMENT = 0, 1
SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL.

    A page is labelled by its matching curated rule. Otherwise, the last number in its path is used as a
    ``doc_id``, and the page is labelled as blocked if that document is low quality or toxic. A quarter of
    the labelled pages is held out to validate the mined rules. Validation uses only pages without a
    curated rule, since mined rules apply only to those.
    """
    urls = materialize(parse_urls(load(spark, source, "pages"), SITE_RULES))
    should_block = F.max((col("quality") == 0) | (col("toxic") == 1)).alias("unwanted")
    labels = load(spark, source, "labels").groupBy("doc_id").agg(should_block)
    path_doc_id = try_element_at(
        regexp_extract_all("path", lit("[0-9]+"), 0), lit(-1)
    ).try_cast("long")
    labelled_by_document = (
        urls.filter(col("verdict").isNull())
        .withColumn("doc_id", path_doc_id)
        .join(prepare_for_skew_join(labels.dropna()), "doc_id")
        .withColumn("verdict", when(col("unwanted"), "block").otherwise("allow"))
    )
    labelled = urls.unionByName(labelled_by_document.select(urls.columns))
    is_held_out = pmod(xxhash64("page_id"), 4) == 0
    mined_rules = mine_rules(labelled.filter(~is_held_out))
    return classify_urls(
        urls, validate_rules(mined_rules, labelled_by_document.filter(is_held_out))
    )


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Summarise each document after removing passages of 400 bytes or more that are repeated in the corpus.

    A repeated passage of over 50 words is retained if it is shorter than 400 bytes. ``n_marked`` counts the
    input bytes in all repeated passages of over 50 words, whether or not they were removed.
    """
    marked_bytes = aggregate(
        "marked",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        load(spark, source, "documents"), mark=WordRepeatSearchConfig()
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        marked_bytes.alias("n_marked"),
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score each document for quality, holding out a fifth of the labels to evaluate the ranking."""
    return score_quality(
        load(spark, source, "documents"), training_labels(spark, source)
    ).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        col("accepted").cast("int").alias("predicted"),
    )


def dropout_encodings(
    spark: SparkSession, source: str, vocabularies: str | None = None, seed: int = 0
) -> DataFrame:
    """Encode each document as SentencePiece ids with 10% BPE dropout, verified by round-trip decoding."""
    documents = load(spark, source, "documents")
    encoded = encode_documents(
        documents, resolve_vocabulary_path(PIECE_VOCABULARY, vocabularies), seed=seed
    )
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def embedding_duplicates(
    spark: SparkSession, source: str, reach: float = CosineSearchConfig.reach
) -> DataFrame:
    """Cluster same-label embeddings with a cosine similarity of at least 0.98, and keep one per cluster.

    A ``reach`` of 1 guarantees that no matching pair is missed.
    """
    return find_similar_vectors(
        load(spark, source, "embeddings"), CosineSearchConfig(reach=reach)
    )


def secret_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report the secrets in each document, counted by kind and listed by position."""
    documents = load(spark, source, "documents")
    base_kinds, extra_kinds = (
        [rule.kind for rule in rules] for rules in (BASE_RULES, FORMAT_RULES)
    )
    return _build_span_report(
        documents,
        find_secrets(documents),
        base_kinds,
        extra_kinds,
        order=("start", "rank"),
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Report the personal data (PII) in each document, counted and listed by kind."""
    documents = load(spark, source, "documents")
    base_kinds = [rule.kind for rule in SEED_RULES]
    return _build_span_report(
        documents,
        find_personal_data(documents),
        base_kinds,
        [DISCOVERED_KIND],
        order=("rank", "start"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Cluster near-duplicate documents with a weighted similarity of at least 0.8 over five-word shingles."""
    return find_near_duplicates(load(spark, source, "documents"))


def sequence_packing(
    spark: SparkSession, source: str, vocabularies: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return packing_manifest(load(spark, source, "documents"), vocabularies)


def exact_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(load(spark, source, "documents"))


def source_mix(
    spark: SparkSession, source: str, weights: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, cycling ``weights`` over the sources."""
    doc_sizes = materialize(compute_document_sizes(load(spark, source, "documents")))
    targets = compute_source_targets(
        doc_sizes, assign_cyclic_weights(doc_sizes, weights)
    )
    sampled_counts = (
        schedule_mix(doc_sizes, targets)
        .groupBy("doc_id")
        .agg(F.sum("length").alias("taken"))
    )
    report = join_null_safe(
        doc_sizes.join(sampled_counts, "doc_id", "left"),
        broadcast_if_small(targets),
        ["source"],
    )
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    ).fillna(0, "taken")


def embedding_codes(spark: SparkSession, source: str) -> DataFrame:
    """Encode each embedding as a four-byte code, and report the squared error per vector and per label."""
    vectors = materialize(quantize_embeddings(load(spark, source, "embeddings")))
    codebooks = train_codebooks(vectors)
    codes = materialize(encode_vectors(vectors, codebooks))
    label_errors = codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return join_null_safe(codes, broadcast_if_small(label_errors), ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def filter_interactions(
    spark: SparkSession, source: str, out: str | None = None, batches: int = 4
) -> DataFrame:
    """Report what each of five filters removes from each source, at each step of every filter ordering.

    The ``documents`` files are streamed in roughly ``batches`` micro-batches. If ``out`` is set, the stream
    state is persisted there, and the next call reads only new files.
    """
    documents = read_table_stream(spark, source, "documents", batches)
    labels = load(spark, source, "labels")
    with get_checkpoint_folder(spark).temporary("shoalmark-audit") as temp_dir:
        return audit_filter_orders(
            materialize(
                count_filter_failures(
                    documents, labels, Workspace(spark, out or temp_dir.path)
                )
            )
        )


def training_labels(spark: SparkSession, source: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load(spark, source, "labels").filter(~_is_held_out())


def packing_manifest(
    documents: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Pack documents into sequences, replacing each chunk's token ids with their checksum."""
    assignments = assign_chunks_to_sequences(
        _pieces(documents, vocabularies), SEQUENCE_TOKENS, digest=crc32
    )
    checksum = col("ids").alias("ids_crc32")
    return assignments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def packed_sequences(
    documents: DataFrame, vocabularies: str | None = None
) -> DataFrame:
    """Build the padded sequences that ``packing_manifest`` describes for the same documents."""
    return assemble_sequences(
        assign_chunks_to_sequences(_pieces(documents, vocabularies), SEQUENCE_TOKENS),
        SEQUENCE_TOKENS,
        PADDING,
    )


def _pieces(documents: DataFrame, vocabularies: str | None) -> DataFrame:
    return tokenise_and_chunk(
        documents,
        resolve_vocabulary_path(PACKING_VOCABULARY, vocabularies),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def _build_span_report(
    documents: DataFrame,
    spans: DataFrame,
    base_kinds: Sequence[str],
    extra_kinds: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Return one row per document with a count per base kind, a digest of those spans, and a list of all spans."""
    entry = struct(*order, concat_ws(":", "kind", "start", "end").alias("label"))

    def format_spans(condition: Column) -> Column:
        return array_join(
            sort_array(collect_list(when(condition, entry)))["label"], ","
        )

    return (
        select_valid_texts(documents)
        .select("doc_id")
        .distinct()
        .join(
            spans.withColumn(
                "rank", array_position(lit([*base_kinds, *extra_kinds]), col("kind"))
            ),
            "doc_id",
            "left",
        )
        .groupBy("doc_id")
        .agg(
            *(count_if(col("kind") == kind).alias(f"n_{kind}") for kind in base_kinds),
            sha2(format_spans(col("kind").isin(*base_kinds)), 256).alias("base_sha256"),
            format_spans(col("kind").isNotNull()).alias("spans"),
        )
    )
