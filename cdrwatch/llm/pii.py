"""Pseudonymise PII with surrogate values that are consistent across a corpus.

Street, email, IP and MAC addresses, phone, card, account and social security numbers, passwords, keys, signed tokens
and person names are replaced with keyed surrogates of the same kind, script, gender and format.

A first pass extracts the corpus's entities. Joins then check each candidate surrogate against all real values and all
other surrogates, and collisions are retried. As a result, each entity has one surrogate throughout the corpus, no two
entities share one, and no surrogate equals another entity's real value. Known given names are exempt from the last
guarantee: they are permuted within their list, and the surname disambiguates them. The short trailing fragment of a
key block is not treated as an entity and is not checked for collisions.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    lit,
    map_from_entries,
    sequence,
    struct,
    xxhash64,
)

from cdrwatch.functions.sql import aliased_columns
from cdrwatch.llm.batches import make_text_udf
from cdrwatch.llm.columns import column, pack_columns, unpack_columns, sanitize_text
from cdrwatch.llm.entities import (
    MIN_KEY_LINE_CHARS,
    PII_PREFILTER,
    Mention,
    find_mentions,
)
from cdrwatch.llm.given_names import GIVEN_NAMES
from cdrwatch.llm.persons import GENDERS
from cdrwatch.llm.sparse_join import join_few
from cdrwatch.llm.surrogates import SurrogateGenerator, match_mention_format
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise

ENTITY = ["kind", "value"]
# Long values are split into chunks of at most a few hundred characters, so this also bounds the broadcast size in bytes.
MAX_BROADCAST_ENTITIES = 50_000
# If an entity has no available surrogate after this many doublings of its attempts, its kind is considered exhausted.
MAX_DOUBLINGS = 10
SPANS = "array<struct<kind: string, start: int, end: int>>"


def _texts_with_mentions(
    texts: pa.Array, known_names: frozenset[str]
) -> Iterator[tuple[int, str, list[Mention]]]:
    for index in pc.indices_nonzero(
        pc.match_substring_regex(texts, PII_PREFILTER)
    ).to_pylist():
        text = texts[index].as_py()
        if mentions := find_mentions(text, known_names):
            yield index, text, mentions


def _extract_entities(rows: DataFrame, known_names: frozenset[str]) -> DataFrame:
    """Return the distinct `kind, value, gender` entities in each row's `text`, along with its `row_key`."""

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {
                "row_key": pa.int64(),
                "kind": pa.string(),
                "value": pa.string(),
                "gender": pa.int32(),
            }
        )
        for batch in batches:
            records = [
                {
                    "row_key": batch["row_key"][index].as_py(),
                    "kind": kind,
                    "value": value,
                    "gender": gender,
                }
                for index, _, mentions in _texts_with_mentions(
                    batch["text"], known_names
                )
                for kind, value, gender in {mention[2:] for mention in mentions}
            ]
            yield pa.RecordBatch.from_pylist(records, schema)

    return rows.mapInArrow(
        extract_batches, "row_key bigint, kind string, value string, gender int"
    )


def _derive_corpus_key(entities: DataFrame) -> bytes:
    """Derive a key by hashing all entities, so that reproducing it requires knowing every real value."""
    hashes = entities.agg(
        *(bit_xor(xxhash64(lit(salt), *ENTITY)) for salt in range(4))
    ).first()
    return repr(tuple(hashes)).encode()


def _propose_surrogate(generator: SurrogateGenerator, attempt: Column) -> Column:
    def propose_batch(
        values: pa.Array, kinds: pa.Array, attempts: pa.Array
    ) -> list[str]:
        return list(
            map(
                generator.propose,
                kinds.to_pylist(),
                values.to_pylist(),
                attempts.to_pylist(),
            )
        )

    return make_text_udf(lambda: propose_batch, "string")("value", "kind", attempt)


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each entity a collision-free `surrogate` and record the `attempt` that produced it.

    `entities` must contain materialised, distinct `kind, value, gender` rows. Each entity selects its first candidate
    that is neither a real value nor already assigned. If several entities select the same one, the entity with the
    smallest value gets it and the others retry with twice as many candidates.
    """
    pending = entities
    reserved = entities.selectExpr("kind", "value AS surrogate")
    assigned_dfs = []
    for step in range(MAX_DOUBLINGS):
        first, last = (
            col("gender") + len(GENDERS) * index
            for index in (2**step - 1, 2 ** (step + 1) - 2)
        )
        attempts = pending.withColumn(
            "attempt", explode(sequence(first, last, lit(len(GENDERS))))
        )
        candidates = attempts.withColumn(
            "surrogate", _propose_surrogate(generator, col("attempt"))
        )
        available = candidates.join(reserved, ["kind", "surrogate"], "left_anti")
        selected = available.groupBy(*ENTITY).agg(
            *aliased_columns(
                attempt="min(attempt)", surrogate="min_by(surrogate, attempt)"
            )
        )
        winners = selected.groupBy("kind", "surrogate").agg(
            F.min(struct("value", "attempt")).alias("winner")
        )
        assigned_dfs.append(
            materialise(
                winners.select("kind", "winner.value", "winner.attempt", "surrogate")
            )
        )
        pending = materialise(pending.join(assigned_dfs[-1], ENTITY, "left_anti"))
        if pending.isEmpty():
            return reduce(DataFrame.union, assigned_dfs)
        reserved = reserved.union(assigned_dfs[-1].select("kind", "surrogate"))
    raise ValueError(
        f"The corpus holds so many values of the kind {pending.first().kind} that no stand-ins are left"
    )


def _replace_mentions(
    text: str,
    mentions: list[Mention],
    attempts: dict[str, int],
    generator: SurrogateGenerator,
) -> tuple[str, list]:
    parts, spans, read_pos, write_pos = [], [], 0, 0
    for start, end, kind, value, _ in mentions:
        replacement = match_mention_format(
            text[start:end],
            kind,
            generator.propose(kind, value, attempts.get(f"{kind}:{value}", 0)),
        )
        write_pos += start - read_pos
        spans.append(
            {"kind": kind, "start": write_pos, "end": write_pos + len(replacement)}
        )
        parts += text[read_pos:start], replacement
        read_pos = end
        write_pos = write_pos + len(replacement)
    return "".join(parts) + text[read_pos:], spans


def replace_personal_data(
    docs: DataFrame,
    key: bytes | None = None,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Replace PII in the text with surrogates, and add `replacements`: their kind, start and end in the new text.

    Offsets are zero-based code point positions, and real values are never returned. Pass a secret `key` to get the same
    surrogates across corpora; by default it is derived from this corpus's entities, so reruns are deterministic. Null
    texts and texts without entities are unchanged. Ids may be null or duplicated; they only serve to distribute
    duplicate texts across tasks. Names are detected in cased scripts, as described in `persons.find_name_roles`. Values
    of any length are replaced in full; a long value is reported as several adjacent replacements. When a format has few
    unused values, surrogates fall back to other valid formats of the same kind. Raises ValueError if a kind runs out
    of surrogates.
    """
    known_names = frozenset(name for pool in given_names.values() for name in pool)
    row_key = xxhash64(column(doc_id), sanitize_text(text))
    doc_entities = materialise(
        _extract_entities(
            docs.select(row_key, sanitize_text(text)).toDF("row_key", "text"),
            known_names,
        )
    )
    entities_to_check = doc_entities.filter(
        f"kind != 'given_name' AND (kind != 'key_block' OR length(value) >= {MIN_KEY_LINE_CHARS})"
    )
    entities = materialise(
        entities_to_check.groupBy(*ENTITY).agg(
            *aliased_columns(gender="coalesce(min(nullif(gender, 0)), 0)")
        )
    )
    generator = SurrogateGenerator(key or _derive_corpus_key(entities), given_names)

    # Tasks can compute attempt 0 locally, so only the rare later attempts need to be joined back to their documents.
    retried = materialise(
        assign_surrogates(entities, generator).filter("attempt > 0").drop("surrogate")
    )
    affected = materialise(
        join_lookup(
            doc_entities, retried, ENTITY, max_broadcast_rows=MAX_BROADCAST_ENTITIES
        )
    )
    entries = collect_set(struct(concat_ws(":", *ENTITY), "attempt"))
    attempts = materialise(
        affected.groupBy("row_key").agg(map_from_entries(entries).alias("attempts"))
    )
    broadcast_limit = (
        MAX_BROADCAST_ENTITIES if affected.count() <= MAX_BROADCAST_ENTITIES else 0
    )

    def replace_batch(texts: pa.Array, attempt_maps: pa.Array) -> list[dict | None]:
        results = [None] * len(texts)
        for index, original_text, mentions in _texts_with_mentions(texts, known_names):
            new_text, spans = _replace_mentions(
                original_text,
                mentions,
                dict(attempt_maps[index].as_py() or ()),
                generator,
            )
            results[index] = {"text": new_text, "spans": spans}
        return results

    changes = make_text_udf(lambda: replace_batch, f"text string, spans {SPANS}")(
        sanitize_text("text"), "attempts"
    )
    rows = join_few(
        pack_columns(docs, row_key=row_key), attempts, "row_key", broadcast_limit
    ).withColumn("text", col("row")[text])
    with_changes = rows.select("row", changes.alias("change"))
    results = with_changes.select(
        col("row")
        .withField(f"`{text}`", coalesce("change.text", col("row")[text]))
        .alias("row"),
        coalesce("change.spans", array().cast(SPANS)).alias("replacements"),
    )
    return unpack_columns(results, "replacements")
