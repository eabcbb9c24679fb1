"""Named queries that run the corpus operators on a data directory, with equivalent DuckDB SQL where possible.

Large outputs such as texts and token ids are reported as hashes, so that two runs can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm import (
    byte_bpe,
    fill_in_middle,
    kneser_ney,
    language_id,
    mixing,
    near_duplicates,
    periodic_runs,
    pivot_search,
    quality,
    sanitising,
    sharding,
    simhash,
    token_files,
    tree_search,
    vectors,
)
from balcao.llm.frames import (
    filter_by_doc_ids,
    sparing_disk,
    stored,
    stored_briefly,
    valid_utf8_text,
)
from balcao.llm.identifiers import IDENTIFIERS
from balcao.llm.tasks import configure_arrow_batch_size
from balcao.operators.skew import repartition_if_few_splits
from balcao.sources.folders import scratch_path
from balcao.sources.tables import table_path

SOURCE_WEIGHTS = (3, 1, 2)

_IS_QUERY = "id % 20 = 0"
_IS_HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 4 <=> 2"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning it if it has too few input splits to use all cores."""
    configure_arrow_batch_size(spark)
    return repartition_if_few_splits(
        _read_table(spark, data_dir, "documents"), "doc_id"
    )


def load_default_codec(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    """Load the 50,000-token byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return byte_bpe.ByteBpe(
        byte_bpe.read_ranks(
            _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.tiktoken")
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20 approximate nearest neighbours for every 20th embedding, with recall measured against brute force."""
    vectors_df = vectors.filter_finite_vectors(
        _read_table(spark, data_dir, "embeddings")
    )
    neighbours_df, calibration = tree_search.find_approximate_neighbours(
        vectors_df.where(_IS_QUERY), vectors_df, k=20
    )
    return neighbours_df.withColumn("calibrated_recall", F.lit(calibration.recall))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII identifier counts by kind, a hash of their spans, and all sanitised spans."""
    kinds = [identifier.kind for identifier in IDENTIFIERS]
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    identifier_spans_expr = f"filter(spans, span -> span.kind IN {tuple(kinds)})"
    return sanitising.sanitise(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        *(
            f"CAST(size(filter(spans, span -> span.kind = '{kind}')) AS BIGINT) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({span_list_template.format(identifier_spans_expr)}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on all but a 25% holdout set."""
    docs = read_documents(spark, data_dir).selectExpr(
        "doc_id", "text", "lang", f"{_IS_HELD_OUT} AS held_out"
    )
    model = language_id.train_language_model(docs.where("NOT held_out"))
    return language_id.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as compressed token ids, then read it back and report each document's offset and checksum."""
    path = scratch_path(spark, "token-files")
    tokenizer = token_files.BatchTokenizer(
        _get_vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    token_files.write_token_files(
        _read_table(spark, data_dir, "documents"), path, tokenizer, end_id=0
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact top 20 matches for every 20th embedding, with components rounded down to multiples of 1/64."""
    quantised_df = pivot_search.quantise(
        vectors.filter_finite_vectors(_read_table(spark, data_dir, "embeddings")),
        scale=64,
    )
    return pivot_search.exact_top_k(quantised_df.where(_IS_QUERY), quantised_df, k=20)


TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * CAST(x AS DOUBLE))) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, CAST(list_inner_product(q.vector, c.vector) AS BIGINT) AS score
    FROM quantised q JOIN quantised c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 20
"""


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled from each document for a data mix of 1.5 times the corpus size, capped at two epochs."""
    docs = mixing.with_size_and_quality(read_documents(spark, data_dir))
    stats_df = stored(
        docs.select("doc_id", "source", "size", "quality"), "document-sizes"
    )
    sampled_df = mixing.apply_mix(
        stats_df, mixing.plan_mix(stats_df, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)
    )
    return sampled_df.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


def duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose three-word shingles have Jaccard similarity >= 0.85, and flag one to keep per cluster."""
    return near_duplicates.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, similarity=0.85
    )


DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word) OVER onwards, lead(word, 2) OVER onwards) AS shingle
    FROM placed WINDOW onwards AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 2, 1)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 85 * (x.n_shingles + y.n_shingles - n)
), reachable(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON other = a
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reachable JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""


def perplexity_filter(
    spark: SparkSession,
    data_dir: str,
    limits: quality.TrainingSampleLimits | None = None,
) -> DataFrame:
    """Report each document's perplexity under a trigram model and whether it passes the quality filter.

    The model is trained on all distinct texts labelled high-quality and not toxic, or on a sample of them if
    ``limits`` is given. Every document is scored in full and contributes to the thresholds.
    """
    docs = read_documents(spark, data_dir)
    trusted_df = filter_by_doc_ids(
        docs,
        _read_table(spark, data_dir, "labels")
        .where("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id"),
    )
    texts_df = trusted_df.select(valid_utf8_text().alias("text"))
    texts_df = (
        texts_df.distinct()
        if limits is None
        else quality.sample_training_texts(texts_df, limits)
    )
    with sparing_disk(spark), stored_briefly(texts_df, "trusted-texts") as texts_df:
        model = kneser_ney.train_ngram_model(
            texts_df, shards=kneser_ney.estimate_num_shards(texts_df)
        )
    return quality.classify_quality(docs, model)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards by id, and report its shard after resharding to 17."""
    text_bytes_expr = "CAST(coalesce(text, '') AS BINARY)"
    docs = _read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"octet_length({text_bytes_expr}) + 1L AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
        "'key' AS law",
    )
    return sharding.assign_shards(docs, shards=16)


def byte_bpe_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and hashes of its token ids and decoded text."""
    return byte_bpe.encode_and_decode(
        read_documents(spark, data_dir), load_default_codec(tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS BIGINT) AS n_tokens",
        "sha2(concat_ws(' ', CAST(token_ids AS ARRAY<STRING>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to each document and report segment lengths and hashes of the output and restored text."""
    examples_df = fill_in_middle.apply_fill_in_middle(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    text, segments = F.col("text"), F.col("pieces")
    return examples_df.withColumn(
        "pieces", fill_in_middle.parse_fim_segments(text, F.col("form"))
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        *(
            F.char_length(segments[name]).cast("long").alias(f"{name}_chars")
            for name in ("prefix", "middle")
        ),
        F.sha2(text, 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore_original_text(text, segments), 256).alias(
            "restored_sha256"
        ),
    )


INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256('1:' || doc_id), place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
        '<P>' || substr(whole, 1, a) AS head, '<M>' || substr(whole, a + 1, b - a) AS middle,
        '<S>' || substr(whole, b + 1) AS tail,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm'
        END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, a) AS prefix_chars, if(form = 'plain', NULL, b - a) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE whole END)
        AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""


def run_report(docs: DataFrame) -> DataFrame:
    """Report each document's periodic run count, its longest run, and hashes of all runs and of the collapsed text."""
    longest_run_expr = "array_min(transform(runs, run -> struct(-run.length, run.start, run.period, run))).run AS longest"
    run_list_expr = r"array_join(transform(runs, run -> concat(concat_ws(',', run.start, run.length, run.period), '\n')), '')"
    return (
        periodic_runs.collapse_runs(docs.select("doc_id", "text"))
        .selectExpr("*", longest_run_expr)
        .selectExpr(
            "doc_id",
            "CAST(size(runs) AS BIGINT) AS n_runs",
            "longest.*",
            "1000 * longest.length DIV longest.period AS exponent_milli",
            f"sha2({run_list_expr}, 256) AS runs_sha256",
            r"sha2(trim(regexp_replace(coalesce(text, ''), r'\s(?:\s++|(?<! ))', ' ')), 256) AS collapsed_sha256",
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose SimHash fingerprints of four-word shingles are within Hamming distance 4."""
    groups_df = simhash.find_simhash_groups(
        read_documents(spark, data_dir), shingle_words=4, radius=4
    )
    return groups_df.withColumn(
        "fingerprint", F.expr("lower(lpad(hex(fingerprint), 16, '0'))")
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _get_vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder that holds {filename}, as an argument or in TOKENIZER_DIR"
        )
    return Path(directory, filename)
