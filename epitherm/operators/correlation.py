"""Pairwise-complete Pearson correlation of many columns in one scan."""

from collections.abc import Sequence
from itertools import batched, combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from epitherm.functions.values import array_literal, select_as_doubles, create_local_df

# A pair needs 15 aggregation buffer fields. Codegen supports up to 100 per aggregate, but shorter code runs faster.
PAIRS_PER_CHUNK = 2


def _pearson(a: str, b: str) -> Column:
    """Compute the pair count and r. Min/max detects constant columns, as rounding can leave a tiny variance."""
    denominator = F.sqrt(F.regr_sxx(a, b)) * F.sqrt(F.regr_syy(a, b))
    r = F.when(
        (F.min(a) < F.max(a)) & (F.min(b) < F.max(b)),
        F.try_divide(F.regr_sxy(a, b), denominator),
    )
    return F.struct(F.regr_count(a, b).alias("pair_count"), r.alias("r"))


def correlation_matrix(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute ``pair_count`` and ``r`` for every ordered column pair, over the rows where both are non-null.

    ``r`` is null if there are fewer than two such rows or either column is constant on them. Each
    chunk of pairs is partially aggregated before the shuffle, so a task emits one row per chunk.
    """
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    chunks = array_literal(
        [sum(chunk, ()) for chunk in batched(pairs, PAIRS_PER_CHUNK)], "array<int>"
    )
    values = select_as_doubles(df, names).select(F.array("*").alias("values"))
    chunked = values.select("values", F.posexplode(chunks).alias("chunk", "places"))

    operand_indices = range(2 * PAIRS_PER_CHUNK)
    operands = chunked.selectExpr(
        "chunk", *[f"get(values, get(places, {i})) AS v{i}" for i in operand_indices]
    )
    complete = operands.selectExpr(
        "chunk", *[f"IF(v{i ^ 1} IS NULL, NULL, v{i}) AS v{i}" for i in operand_indices]
    )
    results = F.array(
        *[_pearson(f"v{i}", f"v{i + 1}") for i in operand_indices[::2]]
    ).alias("results")
    pair_stats = (
        complete.groupBy("chunk")
        .agg(results)
        .select("chunk", F.posexplode("results").alias("slot", "result"))
        .selectExpr(f"chunk * {PAIRS_PER_CHUNK} + slot AS pair", "result.*")
    )
    entries = sorted(
        {
            (pair, names[x], names[y])
            for pair, (a, b) in enumerate(pairs)
            for x, y in ((a, b), (b, a))
        }
    )
    matrix = create_local_df(
        df.sparkSession, entries, "pair int, col_a string, col_b string"
    )
    return matrix.join(F.broadcast(pair_stats), "pair", "left").selectExpr(
        "col_a",
        "col_b",
        "coalesce(pair_count, 0) AS pair_count",
        "IF(col_a = col_b OR abs(r) > 1, signum(r), r) AS r",
    )
