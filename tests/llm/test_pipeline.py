import re
from collections import Counter

import pyarrow as pa

import corpus_pipeline
from balcao.llm.frames import stored
from balcao.llm.identifiers import Identifier
from balcao.llm.queries import load_default_codec
from balcao.llm.sanitising import SanitisationPolicy
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_every_stage_applies_to_edge_case_rows(spark):
    # The email address is synthetic.
    extra_rows = [
        (20, generate_text(20, 200), "en", "news"),
        (21, generate_text(20, 199), "en", "news"),
    ]
    extra_rows.append(
        (22, f"{generate_text(22, 40)} someone@example.org", "en", "news")
    )
    docs = documents(spark, EDGE_CASE_ROWS + extra_rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    results = {"input": with_conflicting_columns(docs)}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = stored(stage(spark, list(results.values())[-1], ""), name)
    id_counts = {
        name: Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))
        for name, result in results.items()
    }

    assert all(
        result.dtypes == results["input"].dtypes
        for result in list(results.values())[:-1]
    )
    assert id_counts["input"] - id_counts["language_id"] == Counter([2, 3, 4, 8])
    assert id_counts["language_id"] - id_counts["near_dedup"] == Counter([7, 21, 2**62])
    changed_rows = set(collect_sorted_rows(results["pii"], "text", "n_chars")) - set(
        collect_sorted_rows(results["near_dedup"], "text", "n_chars")
    )
    assert (
        changed_rows
        == {(f"{generate_text(22, 40)} [EMAIL]", len(generate_text(22, 40)) + 8)}
        and id_counts["pii"] == id_counts["near_dedup"]
    )
    assert (
        set(id_counts["source_mixing"]) <= set(id_counts["pii"])
        and max(id_counts["source_mixing"].values()) == 2
    )

    encoded = results["byte_bpe"].toArrow()
    decoded = load_default_codec().decode(pa.array(encoded["token_ids"].to_pylist()))
    assert sorted(zip(decoded.to_pylist())) == collect_sorted_rows(
        results["source_mixing"], "text"
    )
    assert all(encoded["round_trips"].to_pylist())


def test_pipeline_handles_empty_corpus(spark, no_docs, tmp_path):
    no_docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_custom_sanitisation_policy_applies_to_tokenized_output(spark, tmp_path):
    # The email address and ticket number are synthetic.
    docs = documents(spark, [(1, "the thing ticket-77 a@example.org", "en", "web")])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    ticket_policy = SanitisationPolicy(
        identifiers=[Identifier("ticket", re.compile("ticket-[0-9]+"), "ticket-")]
    )
    encoded = corpus_pipeline.run(spark, str(tmp_path), ticket_policy).toArrow()
    decoded = load_default_codec().decode(pa.array(encoded["token_ids"].to_pylist()))
    assert set(decoded.to_pylist()) == {"the thing [TICKET] a@example.org"}
