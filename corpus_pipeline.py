"""Turn raw documents into training tokens: identify languages, drop near duplicates, sanitise, mix and encode.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See each operator for how it handles nulls, empty texts, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from balcao.llm import byte_bpe, language_id, mixing, near_duplicates, sanitising
from balcao.llm.frames import stored, valid_utf8_text
from balcao.llm.queries import SOURCE_WEIGHTS, load_default_codec, read_documents
from balcao.llm.sanitising import SanitisationPolicy
from balcao.llm.tasks import configure_arrow_batch_size
from balcao.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or can't be confidently assigned to one of the corpus's labelled languages."""
    configure_arrow_batch_size(spark)
    return language_id.filter_by_language(docs, language_id.train_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, using 80% similarity over five-word shingles."""
    configure_arrow_batch_size(spark)
    return near_duplicates.drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def remove_personal_data(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    policy: SanitisationPolicy = SanitisationPolicy(),
) -> DataFrame:
    """Mask identifiers and the terms that disclose them, and recompute ``n_chars`` if the column is present."""
    configure_arrow_batch_size(spark)
    sanitised_docs = sanitising.sanitise(docs, policy, spans_column=None)
    if "n_chars" not in docs.columns:
        return sanitised_docs
    return sanitised_docs.withColumn(
        "n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source weight, with a budget of 1.5 times the corpus word count.

    A document sampled twice produces two rows with the same ``doc_id``.
    """
    configure_arrow_batch_size(spark)
    return mixing.mix_sources(docs, SOURCE_WEIGHTS, budget=1.5, max_epochs=2)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``token_ids``, its token count, and whether the tokens decode back to its text."""
    configure_arrow_batch_size(spark)
    return byte_bpe.encode_and_decode(docs, load_default_codec()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == valid_utf8_text()).alias("round_trips"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("pii", remove_personal_data),
    ("source_mixing", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(
    spark: SparkSession, sf_dir: str, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result as Parquet in the shared scratch folder.

    ``policy`` controls which personal data is protected, and how strictly.
    """
    docs = read_documents(spark, sf_dir)
    stage_kwargs = {"pii": {"policy": policy}}
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir, **stage_kwargs.get(name, {})), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new location for the table of token ids")
    parser.add_argument(
        "--strictness",
        type=float,
        default=SanitisationPolicy.strictness,
        help="higher removes more terms",
    )
    parser.add_argument(
        "--confidence",
        type=float,
        default=SanitisationPolicy.confidence,
        help="higher removes fewer terms",
    )
    args = parser.parse_args()
    policy = SanitisationPolicy(strictness=args.strictness, confidence=args.confidence)
    run(build_session("corpus pipeline"), args.data_dir, policy).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
