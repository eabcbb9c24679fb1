"""Information-theoretic sanitisation of personal data (after Sánchez and Batet, 2016).

Masking an address is not enough if another word in the text occurs almost exclusively with that address. The protected
entities are the identifier values found in the corpus. An entity ``c`` has ``IC(c) = -log p(c)`` bits of information
content, of which a term ``t`` reveals ``PMI(c; t) = log(p(c, t) / (p(c) p(t)))``. All probabilities are fractions of
the documents. A term discloses the entity if its PMI is at least ``IC(c) / strictness``. It is then generalised to its
stem (a short prefix, such as ``941*`` for ``94110``), or removed if the stem would also disclose the entity.

A term is a run of letters and digits. It co-occurs with an entity if both appear in the same document, at any distance.
Only the hashed terms of texts that contain an identifier are joined, and terms too frequent to disclose an entity are
never paired with it.

To limit the number of pairs, entities that appear in exactly the same texts form a *cohort*, which is paired with each
term once. In a *list* (a text with many entities) this could still produce entities x terms pairs, so terms there are
paired with each *circle*: the entities that appear in the same lists. A term's co-occurrence count with an entity is
its count with the circle in lists plus its count with the cohort in other texts. Entities that co-occur with the term
only in lists differ only in their counts, so each distinct combination of counts is tested once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from balcao.llm import bloom, ragged
from balcao.llm.frames import stored, unwrap_documents, valid_utf8_text, join_lookup
from balcao.llm.identifiers import (
    IDENTIFIERS,
    Identifier,
    Span,
    find_adjacent_identifiers,
    find_identifiers,
    may_contain_identifier,
    replace_spans,
)
from balcao.llm.tasks import (
    BroadcastValue,
    to_struct_array,
    apply_arrow_udf,
    slice_batches,
)
from balcao.llm.words import hash_spans, mix64, find_runs

STEM_CHARACTERS = 3
REMOVED = "[REMOVED]"
LIST_ENTITIES = 9
ENTITIES_PER_LANE = 256

_CONTENTS = "key long, tested long, entities array<long>, terms array<long>, exposed array<boolean>"
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
)


@dataclass(frozen=True)
class SanitisationPolicy:
    """The identifiers to protect and the thresholds for treating a term as disclosing.

    A ``strictness`` of 1 flags only terms that fully identify an entity, and 2 flags those that reveal half of its
    information content. To exclude chance co-occurrences, the PMI's two-sided ``confidence`` interval must lie above 0.

    Some rare terms will always co-occur with an entity by chance, so ``corrected`` applies a Bonferroni correction over
    all terms in the entity's texts, counted per text. Otherwise the confidence level applies to each term separately.
    Counts can't distinguish rare names from rare words, so a document with a rare identifier then loses all its rarest
    words.
    """

    identifiers: Sequence[Identifier] = IDENTIFIERS
    strictness: float = 1.25
    confidence: float = 0.95
    corrected: bool = True


def find_disclosing_terms(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the hashes of each ``entity`` and each ``term`` that discloses it, with ``pmi`` and ``ic`` in bits.

    A term in a long list can disclose every entity in it, giving one row each. ``sanitise`` avoids this expansion.
    """
    cooccurrences = _Cooccurrences(docs, policy)
    list_only_pairs = cooccurrences.entities.join(
        cooccurrences.in_lists, "circle"
    ).join(cooccurrences.elsewhere, ["cohort", "term"], "anti")
    pair_counts = (
        cooccurrences.entities.select("entity", "cohort")
        .join(cooccurrences.elsewhere, "cohort")
        .unionByName(list_only_pairs)
    )
    scores = cooccurrences.pmi(F.col("together")).alias(
        "pmi"
    ), cooccurrences.ic().alias("ic")
    return pair_counts.where(cooccurrences.discloses()).select(
        "entity", "term", *scores
    )


def sanitise(
    docs: DataFrame,
    policy: SanitisationPolicy = SanitisationPolicy(),
    spans_column: str | None = "spans",
) -> DataFrame:
    """Redact personal data from ``text``, and add the replaced spans as ``spans_column`` unless it is None.

    Spans are ``(kind, start, end)`` in code points of the original text, and may overlap. Identifiers come first,
    grouped by kind, each replaced by its kind in brackets. Next are ``adjoining`` spans: identifiers concatenated with
    an adjacent one. Last are ``term`` spans: every occurrence of a term that discloses an entity in the same text.
    Null texts and texts without identifiers are unchanged. Duplicate rows are included in the counts.
    """
    disclosing_terms = _Cooccurrences(docs, policy).revealing_terms()
    terms_by_text = stored(
        disclosing_terms.groupBy("key").agg(F.collect_set("term").alias("terms")),
        "disclosing-terms",
    )
    is_candidate = apply_arrow_udf(
        lambda texts: may_contain_identifier(texts, policy.identifiers),
        valid_utf8_text(),
        "boolean",
    )
    joined = join_lookup(
        docs, F.xxhash64(valid_utf8_text()), terms_by_text, only=is_candidate
    ).withColumn("text", F.col("doc.text"))

    rewritten = apply_arrow_udf(
        lambda rows: _rewrite_batch(rows.field("text"), rows.field("terms"), policy),
        F.struct(valid_utf8_text().alias("text"), "terms"),
        "text string, spans array<struct<kind: string, start: int, end: int>>",
    )
    extra_columns = {spans_column: F.col("rewritten.spans")} if spans_column else {}
    return unwrap_documents(
        joined.withColumn("rewritten", rewritten),
        text=F.coalesce("rewritten.text", "text"),
        **extra_columns,
    )


class _Cooccurrences:
    """Term-entity co-occurrence counts.

    ``in_lists`` has counts within lists, by circle. ``elsewhere`` has total counts, by cohort, for pairs that co-occur
    in at least one non-list text.
    """

    def __init__(self, docs: DataFrame, policy: SanitisationPolicy):
        self._total = float(docs.count())
        self._policy = policy
        size_exprs = (
            f"size(entities) >= {LIST_ENTITIES} AS is_list",
            f"size(entities) DIV {ENTITIES_PER_LANE} + 1 AS lanes",
        )
        texts = _find_texts_with_entities(docs, policy).selectExpr("*", *size_exprs)
        mentions = texts.selectExpr(
            "key", "copies", "tested", "is_list", "lanes", "explode(entities) AS entity"
        )
        entity_stats = mentions.groupBy("entity").agg(
            F.expr("sum(copies) AS with_entity"),
            F.expr("count(*) AS entity_texts"),
            F.expr("greatest(sum(tested), 1) AS tests"),
            F.expr("bit_xor(key) AS cohort"),
            F.expr("bit_xor(key) FILTER (WHERE is_list) AS circle"),
        )
        self.entities = stored(entity_stats, "entities")

        terms = texts.selectExpr(
            "key", "lanes", "inline(arrays_zip(terms, exposed)) AS (term, exposed)"
        )
        frequencies = stored(
            _compute_document_frequencies(docs, terms.where("exposed")),
            "term-frequencies",
        )
        self.pairs = self._paired(
            terms.join(frequencies, "term"), mentions.join(self.entities, "entity")
        )

        aggregations = (
            F.expr("sum(copies) AS together"),
            F.expr("count(*) AS joint_texts"),
            F.expr("any(exposed) AS exposed"),
        )
        self.in_lists = (
            self.pairs.where("is_list")
            .groupBy("circle", "term", "with_term")
            .agg(*aggregations)
        )
        group_columns = (
            "cohort",
            "circle",
            "term",
            "with_term",
            "with_entity",
            "entity_texts",
            "tests",
        )
        non_list_counts = (
            self.pairs.where("NOT is_list")
            .withColumnRenamed("group", "cohort")
            .groupBy(*group_columns)
            .agg(*aggregations)
        )
        list_counts = self.in_lists.select(
            "circle",
            "term",
            F.struct("together", "joint_texts", "exposed").alias("listed"),
        )
        self.elsewhere = non_list_counts.join(
            list_counts, ["circle", "term"], "left"
        ).selectExpr(
            *group_columns,
            *(
                f"{name} + coalesce(listed.{name}, 0) AS {name}"
                for name in ("together", "joint_texts")
            ),
            "exposed OR listed.exposed <=> true AS exposed",
        )

    def revealing_terms(self) -> DataFrame:
        """Return each text's ``key`` with every ``term`` in it that discloses one of its entities."""
        # Co-occurrences outside lists only strengthen the evidence, so it is safe to test on list counts alone.
        entities_by_counts = self.entities.groupBy(
            F.col("circle").alias("own_circle"), "with_entity", "entity_texts"
        )
        is_disclosed = F.expr("circle = own_circle") & self.discloses()
        disclosing_in_lists = self.in_lists.join(
            entities_by_counts.agg(F.min("tests").alias("tests")),
            is_disclosed,
            "left_semi",
        )
        unpivot_groups = "stack(2, false, cohort, true, circle) AS (is_list, group)"
        disclosing = self.elsewhere.where(self.discloses()).selectExpr(
            unpivot_groups, "term"
        )
        disclosing = disclosing.union(
            disclosing_in_lists.selectExpr("true", "circle", "term")
        )
        return self.pairs.where("exposed").join(
            disclosing, ["is_list", "group", "term"], "left_semi"
        )

    def ic(self) -> Column:
        return F.log2(self._total / F.col("with_entity"))

    def pmi(self, joint_count: Column) -> Column:
        return F.log2(
            joint_count * self._total / F.col("with_entity") / F.col("with_term")
        )

    def discloses(self) -> Column:
        joint_count = F.col("together")
        return (
            F.col("exposed")
            & (self.pmi(joint_count) > 0)
            & self._gives_away(joint_count)
            & self._beyond_chance()
        )

    def _paired(self, terms: DataFrame, mentions: DataFrame) -> DataFrame:
        """Pair each term in a text with each ``group`` it might disclose: circles in lists, cohorts otherwise.

        The join is salted on ``lane`` to limit skew: a long list's terms are split across salt values, and its groups
        are replicated to each.
        """
        group = F.expr("if(is_list, circle, cohort) AS group")
        max_counts = (
            F.max(name).alias(name) for name in ("with_entity", "entity_texts", "tests")
        )
        groups = mentions.groupBy(
            "key", "copies", "is_list", "lanes", "circle", group
        ).agg(*max_counts)
        replicated_groups = groups.withColumn(
            "lane", F.expr("explode(sequence(0, lanes - 1))")
        ).drop("lanes")
        salted_terms = terms.withColumn("lane", F.pmod("term", "lanes")).drop("lanes")
        # The joint count is at most the smaller document frequency, so this only prunes pairs that cannot disclose.
        may_disclose = self._gives_away(F.least("with_entity", "with_term"))
        return stored(
            salted_terms.join(replicated_groups, ["key", "lane"])
            .where(may_disclose)
            .drop("lane"),
            "cooccurrences",
        )

    def _gives_away(self, joint_count: Column) -> Column:
        return (
            self.pmi(joint_count) * float(self._policy.strictness) >= self.ic() - 1e-9
        )

    def _beyond_chance(self) -> Column:
        """Test whether the entity is significantly more frequent in the term's documents than in the whole corpus.

        Uses the Chernoff bound on the binomial tail, which is exact for a term that never occurs without the entity.
        Duplicates are not independent trials, so each of the entity's distinct texts counts once here.
        """
        trials = F.expr("with_term - together + joint_texts")
        observed = F.col("joint_texts") / trials
        expected = F.expr(
            f"entity_texts / ({self._total}D - with_entity + entity_texts)"
        )
        kl_complement = F.when(
            observed < 1, (1 - observed) * (F.log(1 - observed) - F.log(1 - expected))
        ).otherwise(0.0)
        p_value_bound = F.exp(
            -trials * (observed * F.log(observed / expected) + kl_complement)
        )
        num_tests = F.col("tests") if self._policy.corrected else 1
        return (observed > expected) & (
            p_value_bound * num_tests <= (1 - self._policy.confidence) / 2
        )


def _find_texts_with_entities(docs: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return the ``_extract_entities_and_terms`` row and ``copies`` count of each distinct text with an identifier."""

    def extract_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            if spans_by_row := find_identifiers(batch["text"], policy.identifiers):
                yield _extract_entities_and_terms(
                    batch.take(list(spans_by_row)), list(spans_by_row.values()), policy
                )

    texts = docs.select(valid_utf8_text().alias("text")).withColumn(
        "key", F.xxhash64("text")
    )
    contents = texts.mapInArrow(extract_contents, _CONTENTS)
    deduplicated = (
        contents.where("size(entities) > 0")
        .groupBy(*contents.columns)
        .agg(F.count("*").alias("copies"))
    )
    return stored(deduplicated, "texts-with-entities")


def _compute_document_frequencies(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Count the documents containing each ``term`` in ``wanted``. Bloom filter false positives may add extra terms."""
    broadcast_filter = BroadcastValue(
        docs.sparkSession, bloom.build_filter(wanted, "term")
    )

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            terms = _BatchTerms(batch["text"])
            for hashes in (terms.hashes, terms.stems):
                match_indices = np.flatnonzero(
                    bloom.may_contain(broadcast_filter.get(), hashes)
                )
                distinct_per_text, _ = ragged.distinct(
                    hashes[match_indices], np.searchsorted(match_indices, terms.bounds)
                )
                values, counts = np.unique(distinct_per_text, return_counts=True)
                yield pa.record_batch({"term": values.view(np.int64), "n": counts})

    partial_counts = docs.select(valid_utf8_text().alias("text")).mapInArrow(
        count_terms, "term long, n long"
    )
    return partial_counts.groupBy("term").agg(F.sum("n").alias("with_term"))


class _BatchTerms:
    """The term hashes, stem hashes and per-text term offsets of a batch of texts."""

    def __init__(self, texts: pa.Array):
        self._data, self._text_bounds = data, text_bounds = ragged.from_strings(texts)
        is_alnum = (((data | 0x20) - ord("a")) < 26) | ((data - ord("0")) < 10)
        non_ascii = np.flatnonzero(data > 0x7F)
        characters = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<U1"
        )
        is_alnum[non_ascii] = np.strings.isalnum(characters)[
            np.cumsum(data[non_ascii] >= 0xC0) - 1
        ]
        self._starts, self._ends, self.bounds = find_runs(is_alnum, text_bounds)

        stem_ends = self._starts.copy()
        for _ in range(STEM_CHARACTERS):
            lead_bytes = data.take(stem_ends, mode="clip")
            stem_ends += (
                np.uint8(1)
                + (lead_bytes >= 0xC0)
                + (lead_bytes >= 0xE0)
                + (lead_bytes >= 0xF0)
            )
        self.hashes = hash_spans(data, self._starts, self._ends)
        self.stems = mix64(
            hash_spans(data, self._starts, np.minimum(stem_ends, self._ends))
        )

    def outside(
        self, row: int, spans: Sequence[Span]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices and code point starts and ends of one text's terms that overlap none of ``spans``."""
        byte_start, byte_end = self._text_bounds[row : row + 2]
        char_offsets = ragged.lengths_to_offsets(
            self._data[byte_start:byte_end] & 0xC0 != 0x80
        )
        indices = np.arange(*self.bounds[row : row + 2])
        starts = char_offsets[self._starts[indices] - byte_start]
        ends = char_offsets[self._ends[indices] - byte_start]
        spans_started = np.searchsorted(sorted(span.start for span in spans), ends)
        spans_ended = np.searchsorted(
            sorted(span.end for span in spans), starts, side="right"
        )
        is_outside = spans_started == spans_ended
        return indices[is_outside], starts[is_outside], ends[is_outside]


def _extract_entities_and_terms(
    documents: pa.RecordBatch,
    spans_by_row: list[list[Span]],
    policy: SanitisationPolicy,
) -> pa.RecordBatch:
    """Return the hashes of each text (``key``), its ``entities``, and its distinct ``terms`` and their stems.

    Terms inside identifiers are included, to match the document frequencies. ``exposed`` flags the terms that remain
    after masking, and ``tested`` counts them, excluding stems.
    """
    terms = _BatchTerms(documents["text"])
    normalisers = {
        identifier.kind: identifier.entity for identifier in policy.identifiers
    }
    entities = []
    term_hashes = []
    exposed = []
    tested = []
    for row, (text, spans) in enumerate(
        zip(documents["text"].to_pylist(), spans_by_row)
    ):
        spans = spans + find_adjacent_identifiers(text, spans, policy.identifiers)
        entity_keys = {
            f"{span.kind}:{normalisers[span.kind](text[span.start : span.end])}".encode()
            for span in spans
        }
        entities.append(
            np.array(
                sorted(map(xxhash.xxh3_64_intdigest, entity_keys)), np.uint64
            ).view(np.int64)
        )
        row_slice, (exposed_indices, _, _) = slice(
            *terms.bounds[row : row + 2]
        ), terms.outside(row, spans)
        hashes = np.union1d(terms.hashes[row_slice], terms.stems[row_slice])
        is_exposed = np.zeros(len(hashes), bool)
        is_exposed[
            np.searchsorted(
                hashes, [terms.hashes[exposed_indices], terms.stems[exposed_indices]]
            )
        ] = True
        term_hashes.append(hashes.view(np.int64))
        exposed.append(is_exposed)
        tested.append(len(set(terms.hashes[exposed_indices].tolist())))

    list_columns = {
        name: ragged.to_lists(
            np.concatenate(parts), ragged.lengths_to_offsets(list(map(len, parts)))
        )
        for name, parts in (
            ("entities", entities),
            ("terms", term_hashes),
            ("exposed", exposed),
        )
    }
    return pa.record_batch({"key": documents["key"], "tested": tested, **list_columns})


def _rewrite_batch(
    texts: pa.Array, disclosing_terms: pa.ListArray, policy: SanitisationPolicy
) -> pa.StructArray:
    """Return each row's redacted text (null if unchanged) and its replaced spans."""
    new_texts = [None] * len(texts)
    all_spans = [()] * len(texts)
    for row, spans in find_identifiers(texts, policy.identifiers).items():
        text = texts[row].as_py()
        spans += sorted(
            span._replace(kind="adjoining")
            for span in find_adjacent_identifiers(text, spans, policy.identifiers)
        )
        replacements = {
            span: REMOVED if span.kind == "adjoining" else f"[{span.kind.upper()}]"
            for span in spans
        }
        if disclosing_terms[row].is_valid:
            replacements |= _generalise_terms(
                text, spans, disclosing_terms[row].values.to_numpy().view(np.uint64)
            )
        new_texts[row], all_spans[row] = replace_spans(text, replacements), list(
            map(tuple, replacements)
        )
    return to_struct_array(
        text=pa.array(new_texts, pa.string()), spans=pa.array(all_spans, _SPANS)
    )


def _generalise_terms(
    text: str, spans: list[Span], disclosing_terms: np.ndarray
) -> dict[Span, str]:
    """Map each disclosing term's span to its stem if that is shorter and non-disclosing, otherwise to ``REMOVED``."""
    terms = _BatchTerms(pa.array([text]))
    indices, starts, ends = terms.outside(0, spans)
    is_disclosing = np.isin(terms.hashes[indices], disclosing_terms)
    has_safe_stem = ~np.isin(terms.stems[indices], disclosing_terms) & (
        ends - starts > STEM_CHARACTERS
    )
    return {
        Span("term", start, end): (
            f"{text[start : start + STEM_CHARACTERS]}*" if keep_stem else REMOVED
        )
        for start, end, keep_stem in zip(
            starts[is_disclosing].tolist(),
            ends[is_disclosing].tolist(),
            has_safe_stem[is_disclosing].tolist(),
        )
    }
