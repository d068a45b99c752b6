"""Document fingerprinting with consistent weighted sampling (Ioffe, 2010).

The terms of a text are its lowercased words, weighted by term frequency. The probability that two
texts match on a given sample equals their generalised Jaccard similarity: the sum of the per-term
minimum counts divided by the sum of the per-term maximum counts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earlygame.functions.columns import record
from earlygame.llm.arrays import let
from earlygame.llm.corpus import text_or_empty, split_words
from earlygame.llm.shuffles import PassthroughColumns, stage_to_disk
from earlygame.operators.joins import lookup_join

# A text's minimum draw times its total weight follows a standard exponential distribution. The
# first pass prunes draws known to exceed this cutoff. Texts whose minimum draw may exceed it (one
# in 400 million) are recomputed without pruning.
DRAW_HORIZON = 24
_QUARTERS = (0, 16, 32, 48)


def fingerprint_texts(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return each document's `keys` and its `signature`, an array of `samples` integers.

    The signature depends only on the text. All texts with no words, including null, share the same
    signature. Rows with identical keys and text are deduplicated, null keys are treated as regular
    values, and other columns are dropped. Terms are counted within each row and draws are
    aggregated map-side, so only one small row per document is shuffled regardless of text length.
    """
    passthrough = PassthroughColumns(docs.select(*keys, "text"), "text")
    internal_keys = passthrough.rows.columns[:-1]
    rows = passthrough.rows.withColumn(
        "key", F.struct(*internal_keys, F.xxhash64(text_or_empty()))
    )
    first_pass = stage_to_disk(_compute_signatures(rows, samples, DRAW_HORIZON))
    signatures = first_pass.where("certain")
    retry_keys = first_pass.where("NOT certain").select("key")
    if not retry_keys.isEmpty():
        retry_rows = lookup_join(
            rows, retry_keys, "key", by=internal_keys[0], how="left_semi"
        )
        signatures = signatures.union(
            stage_to_disk(_compute_signatures(retry_rows, samples, horizon=None))
        )
    keyed = signatures.select(*(f"key.{name}" for name in internal_keys), "signature")
    return passthrough.restore(keyed.withColumn("text", F.lit(None)), "signature").drop(
        "text"
    )


def likeness(one: Column, other: Column) -> Column:
    """Estimate similarity as the fraction of samples on which two signatures match."""
    matches = F.filter(
        F.zip_with(one, other, lambda a, b: a == b), lambda is_match: is_match
    )
    return F.size(matches) / F.size(one)


def signature_to_hex(signature: Column) -> Column:
    """Encode a signature as a hex string with eight digits per sample."""
    digits = F.transform(signature, lambda sample: F.format_string("%08x", sample))
    return F.array_join(digits, "")


def _compute_signatures(
    rows: DataFrame, samples: int, horizon: float | None
) -> DataFrame:
    """Compute each key's signature; `certain` is true if all minimum draws are within `horizon`."""
    min_draws = F.expr(
        f"array({', '.join(f'min({_draw(k, horizon)})' for k in range(samples))})"
    )
    within_horizon = F.forall(
        "draws", lambda draw: draw * F.col("total") < (horizon or float("inf"))
    )
    keys = rows.select("key.*").columns
    return (
        rows.select("key.*", F.inline_outer(_term_frequencies(text_or_empty())))
        .groupBy(*keys)
        .agg(min_draws.alias("draws"), F.max("total").alias("total"))
        .select(
            F.struct(*keys).alias("key"),
            F.transform("draws", lambda draw: F.hash(draw)).alias("signature"),
            (F.isnull("total") | within_horizon.eqNullSafe(True)).alias("certain"),
        )
    )


def _term_frequencies(text: Column) -> Column:
    """Run-length encode the sorted term hashes as (term hash, count, total count) structs."""

    def run_length_encode(terms: Column) -> Column:
        def mark_run_end(term: Column, index: Column) -> Column:
            return F.when(term == F.get(terms, index + 1), 0).otherwise(index + 1)

        def count_terms(run_ends: Column) -> Column:
            def build_term_record(end: Column, index: Column) -> Column:
                weight = end - F.coalesce(F.get(run_ends, index - 1), F.lit(0))
                return record(term=terms[end - 1], weight=weight, total=F.size(terms))

            return F.transform(run_ends, build_term_record)

        return let(F.array_remove(F.transform(terms, mark_run_end), 0), count_terms)

    hashes = F.transform(split_words(F.lower(text)), lambda word: F.xxhash64(word))
    return let(F.sort_array(hashes), run_length_encode)


def _draw(sample: int, horizon: float | None) -> str:
    """Build the SQL for a term's draw in one sample; the term with the minimum draw is sampled.

    Given r and c from Gamma(2, 1) and a uniform b, the weight is quantised to step
    t = floor(ln(weight) / r + b), and the draw is c * exp(-r * (t - b + 1)). The draw depends only
    on the term and the step, so it also identifies the sample. Four hash-derived uniforms give
    r = -ln(u1 u2), c = -ln(u3 u4) and b = -ln(u1) / r, which is uniform and independent of r.

    Step 0 therefore needs one logarithm, and the draw's lower bound needs none. The bound uses only
    the upper 16 bits of each uniform, all taken from a single hash, and prunes most terms.
    """
    upper_bits, lower_bits = (
        [
            f"(shiftright(xxhash64(term ^ {2 * sample + half}L), {shift}) & 65535L)"
            for shift in _QUARTERS
        ]
        for half in (0, 1)
    )
    u1, u2, u3, u4 = (
        f"((double(shiftleft({high}, 16) | {low}) + 0.5D) * {2.0**-32}D)"
        for high, low in zip(upper_bits, lower_bits)
    )
    step = f"double(floor(log({u1} * {u2}, {u1} / weight)))"
    draw = (
        f"-ln({u3} * {u4}) * {u2} * if(weight * {u2} < 1, 1D, pow({u1} * {u2}, {step}))"
    )
    if horizon is None:
        return draw
    h1, h2, h3, h4 = (f"double({high})" for high in upper_bits)
    lower_bound = f"({2.0**32}D - ({h3} + 1) * ({h4} + 1)) * {h2} * if(weight = 1, {2.0**16}D, {h1})"
    return f"if({lower_bound} < weight / total * {horizon * 2.0**64}D, {draw}, NULL)"
