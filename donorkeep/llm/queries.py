"""Queries that run each operator on a full table from an input folder and return a compact report."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from donorkeep.frames import aggregate_by
from donorkeep.functions.literals import string_array_literal
from donorkeep.llm import (
    bpe_codec,
    embedding_dedup,
    jaccard_join,
    language_model,
    nearest_neighbours,
    packing,
    periodic_runs,
    piece_codec,
    pii,
    secret_scan,
    sharding,
    spans,
    toxicity,
)
from donorkeep.llm.dataflow import split_by_bloom_filter
from donorkeep.llm.tokenizing import vocabulary_path
from donorkeep.sources.storage import output_folder

PIECE_MODEL = "piece_bpe_32k.model"
BPE_TOKENIZER = PACKING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _in_fold(fold: int, n_folds: int) -> str:
    """Build a SQL predicate for membership in ``fold``. Documents with a null id belong to no fold."""
    return f"coalesce(crc32(string(doc_id)) % {n_folds} = {fold}, false)"


_LANGUAGE_MODEL_HOLDOUT = _in_fold(0, 10)
_TOXICITY_HOLDOUT = _in_fold(2, 4)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on a 90% split and under its unigram baseline."""
    documents = read_table(spark, folder, "documents")
    model = language_model.train(documents.filter(f"not {_LANGUAGE_MODEL_HOLDOUT}"))
    return model.score(documents).selectExpr(
        "doc_id",
        f"{_LANGUAGE_MODEL_HOLDOUT} as held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L as train_tokens",
        "base_score",
        "score",
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours by inner product among all embeddings, for each id divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    return nearest_neighbours.search(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def _build_span_report(
    findings: DataFrame, spans_expr: str, core_kinds: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Report each document's span count per core kind, a digest of its core spans, and all its reported spans."""
    core_expr = f"filter(reported, span -> array_contains({string_array_literal(core_kinds)}, span.kind))"
    return findings.selectExpr("doc_id", f"{spans_expr} as reported").selectExpr(
        "doc_id",
        *[
            f"bigint(size(filter(reported, span -> span.kind = '{kind}'))) as n_{kind}"
            for kind in core_kinds
        ],
        f"sha2({spans.format_spans(core_expr)}, 256) as base_sha256",
        f"{spans.format_spans('reported')} as spans",
        *extra_exprs,
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report credentials per document: all core-kind findings, plus any others classified as live or shared.

    ``source`` is the repository name. Its owner is the part before the first slash, or the whole name if there is none.
    """
    scanned = secret_scan.scan(
        read_table(spark, folder, "documents"),
        "source",
        "substring_index(source, '/', 1)",
    )
    kinds = [detector.kind for detector in secret_scan.CORE_DETECTORS]
    is_live_or_shared = (
        f"span.verdict in ('{secret_scan.LIVE}', '{secret_scan.SHARED}')"
    )
    spans_expr = f"filter(findings, span -> array_contains({string_array_literal(kinds)}, span.kind) or {is_live_or_shared})"
    count_exprs = [
        f"bigint(size(filter(reported, span -> span.verdict = '{verdict}'))) as n_{verdict}"
        for verdict in (
            secret_scan.LIVE,
            secret_scan.SHARED,
            secret_scan.EXAMPLE,
            secret_scan.PLACEHOLDER,
        )
    ]
    return _build_span_report(
        scanned,
        spans_expr,
        kinds,
        *count_exprs,
        "array_join(reported.verdict, ',') as verdicts",
    )


def shuffled_shards(
    spark: SparkSession, folder: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to eight shards in random order and report each document's shard and slot."""
    written = sharding.write_shards(
        read_table(spark, folder, "documents"),
        output_folder(spark, output_dir),
        shards=8,
    )
    return written.selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L as size",
        "crc32(coalesce(text, '')) as text_crc32",
        "'rows' as law",
        "shard",
        "slot",
        "int(null) as grown_shard",
    )


def piece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document to SentencePiece ids and check that they decode to the original text."""
    model_path = vocabulary_path(PIECE_MODEL, tokenizer_dir)
    documents = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "text", "md5(coalesce(text, '')) as digest"
    )
    return piece_codec.encode(documents, model_path, with_decoded=True).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "ids",
        "n_chunks",
        "md5(text) = digest as round_trip",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Find links and connected components among embeddings with the same label and cosine similarity >= 0.98."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"))


def personal_data_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Report the PII spans in each document, with their scores."""
    findings = pii.find(read_table(spark, folder, "documents"))
    kinds = [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]
    return _build_span_report(
        findings, "pii", kinds, "array_join(reported.score, ',') as scores"
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Find links and connected components among documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard_join.self_join(read_table(spark, folder, "documents"))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame
) -> toxicity.ToxicityModel:
    """Train a toxicity model on 75% of the documents, holding out the rest for evaluation.

    Documents with at least one toxic label are the positive examples. Other labels are only used to estimate the
    class prior, and null labels are ignored.
    """
    documents, labels = (
        df.filter(f"not {_TOXICITY_HOLDOUT}") for df in (documents, labels)
    )
    doc_labels = aggregate_by(
        labels.filter("doc_id is not null"), ["doc_id"], "max(int(toxic = 1)) as toxic"
    )
    hash_expr = "xxhash64(bigint(doc_id)) as hashed"
    positive_ids = doc_labels.filter("toxic = 1").selectExpr("doc_id", hash_expr)
    candidates, _ = split_by_bloom_filter(
        documents.selectExpr("doc_id", "text", hash_expr), positive_ids, "hashed"
    )
    prior = toxicity.estimate_prior(documents, doc_labels)
    return toxicity.train(
        candidates.join(positive_ids, "doc_id", "left_semi"), documents, prior
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = train_toxicity_model(documents, read_table(spark, folder, "labels")).score(
        documents, "score"
    )
    return scored.selectExpr(
        "doc_id",
        f"{_TOXICITY_HOLDOUT} as held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}) as predicted",
    )


def build_token_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit in one sequence, each with a checksum of its token ids."""
    pieces = packing.tokenize_into_pieces(
        documents, vocabulary_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    )
    return pieces.selectExpr(
        "doc_id", "piece", "start", "length", "crc32(ids) as ids_crc32", "ids"
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 4096-token sequences and return each piece's position."""
    return packing.pack(
        build_token_pieces(read_table(spark, folder, "documents"), tokenizer_dir).drop(
            "ids"
        )
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return bpe_codec.encode(
        documents, vocabulary_path(BPE_TOKENIZER, tokenizer_dir), with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) as n_tokens",
        "sha2(array_join(cast(ids as array<string>), ' '), 256) as ids_sha256",
        "sha2(text, 256) as decoded_sha256",
    )


def build_periodic_run_report(documents: DataFrame) -> DataFrame:
    """Report each document's periodic run count, the run with the most repeats, and digests of all runs and of
    the collapsed text. Ties on repeat count go to the first run."""
    has_more_repeats = "run.length * best.period > best.length * run.period"
    best_run_expr = f"aggregate(runs, get(runs, 0), (best, run) -> if({has_more_repeats}, run, best)) as best"
    runs_expr = r"array_join(transform(runs, run -> concat(run.start, ',', run.length, ',', run.period, '\n')), '')"
    return (
        periodic_runs.collapse_runs(documents.select("doc_id", "text"))
        .selectExpr("*", best_run_expr)
        .selectExpr(
            "doc_id",
            "bigint(size(runs)) as n_runs",
            "best.*",
            "1000 * best.length div best.period as exponent_milli",
            f"sha2({runs_expr}, 256) as runs_sha256",
            "sha2(text, 256) as collapsed_sha256",
        )
    )
