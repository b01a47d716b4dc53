"""Suffix array and longest common prefix (LCP) construction by prefix doubling, using only DataFrame functions.

The input has one row per symbol: (sequence, position, symbol). A suffix extends to the end of its
run of consecutive positions. Its prefix is doubled by appending the prefix that starts where it
ends. This needs no shuffle, so prefixes are doubled three times before one distributed sort replaces
them with their ranks (the tupling technique of Dementiev, Kärkkäinen, Mehnert and Sanders, JEA 2008).

A suffix's `name` is its sort key: its first 8 symbols, then the ranks of its next 7 blocks of 8 symbols,
of its next 7 blocks of 64, and so on to its end. Names sort in the same order as their suffixes.

A run is excluded from later iterations once its names are complete, so the data shrinks quickly. Both sides
of every join are plain shuffles, so adaptive query execution can split partitions skewed by a frequent prefix.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    floor,
    lag,
    lead,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from tillbook.functions.columns import union_all
from tillbook.plans.joins import skew_safe_join
from tillbook.plans.ordering import add_running_sums_and_lags
from tillbook.plans.staging import Stage, stage_and_observe

_DOUBLINGS_PER_SORT = 3
_PREFIX_GROWTH_FACTOR = 2**_DOUBLINGS_PER_SORT


def suffix_key() -> Column:
    """Return a struct that identifies a suffix and sorts in order of occurrence."""
    return struct("sequence", "position", "length", "name")


class SuffixArray:
    """Distributed suffix array. `rows` adds each suffix's `length`, `name`, 1-based `rank` and `lcp` to the input.

    `lcp` is the length of the prefix shared with the previous suffix by rank, though counting may stop early
    once it reaches the value in the column named by `enough`. Equal suffixes rank in order of occurrence.
    """

    def __init__(self, symbols: DataFrame, stage_fn: Stage, enough: str = "length"):
        self._hold = stage_fn
        self._named = _named(symbols, stage_fn)
        sort_cols = ["name", "sequence", "position"]
        ranked = add_running_sums_and_lags(
            self._named, sort_cols, sums={"rank": lit(1)}, lags={"other": suffix_key()}
        )
        self.rows = self.with_common_prefix(ranked, enough)

    def with_common_prefix(
        self, suffixes: DataFrame, enough: str = "length"
    ) -> DataFrame:
        """Replace the nullable suffix column `other` with `lcp`, its common prefix length with the row's suffix.

        The matching ranks of two names give the most significant bit of the LCP. Pairs that may share a
        longer prefix skip the matched symbols and compare the names at the new positions.
        """
        pairs = suffixes.withColumns({"own": suffix_key(), "lcp": lit(0)})
        resolved_dfs = []
        while True:
            pairs, pending_count = stage_and_observe(
                _extend_lcp(pairs, enough), count("onward"), self._hold
            )
            resolved_dfs.append(pairs.filter("onward IS NULL").drop("onward"))
            if not pending_count:
                return union_all(resolved_dfs)
            pairs = pairs.filter("onward IS NOT NULL")
            pairs = self._looked_up(
                pairs, "own", col("sequence"), col("position") + col("lcp")
            )
            pairs = self._looked_up(
                pairs, "other", col("onward.sequence"), col("onward.position")
            )

    def longest_matches(self, matches: DataFrame) -> DataFrame:
        """Update each (sequence, position, length, lcp, source) to the first earlier suffix with the longest LCP.

        `source` starts as the location of the earliest suffix in an interval, and `matches` must cover the whole
        interval. A longer match diverges from that source at the same symbol, so suffixes that diverge together
        compare their names at that offset. After each iteration, the possible extension is shorter than the last
        matching block, so few iterations are needed.
        """
        columns = ["sequence", "position", "length", "lcp", "source"]
        match_dfs = [matches.select(columns)]
        pending = True
        skipped = col("skipped")
        branch_keys = ["source", "skipped", "beginning"]
        name_prefixes = transform("name", lambda _, i: F.slice("name", 1, i + 1))
        while pending:
            mismatches = matches.filter("lcp < length").selectExpr(
                "sequence", "position + lcp AS position", "lcp AS skipped", "source"
            )
            suffixes = mismatches.join(self._named, ["sequence", "position"])
            branches = self._hold(
                suffixes.withColumn("beginning", explode(name_prefixes))
            )
            earliest = branches.groupBy(branch_keys).agg(
                F.min(suffix_key()).alias("other"), count("*").alias("members")
            )
            candidates = skew_safe_join(
                branches, earliest.filter("members > 1"), branch_keys, spread="sequence"
            )
            best_candidates = (
                candidates.filter(col("other") < suffix_key())
                .groupBy("sequence", "position", "length", "name", "skipped")
                .agg(
                    max_by("other", size("beginning")).alias("other"),
                    F.max(size("beginning")).alias("entries"),
                )
            )
            pairs, pending = stage_and_observe(
                best_candidates,
                count_if(col("entries") >= _PREFIX_GROWTH_FACTOR),
                self._hold,
            )
            extended = self.with_common_prefix(
                pairs.withColumn("source", col("other"))
            ).withColumns(
                {
                    "position": col("position") - skipped,
                    "length": col("length") + skipped,
                    "lcp": col("lcp") + skipped,
                    "source": struct(
                        "source.sequence",
                        (col("source.position") - skipped).alias("position"),
                    ),
                }
            )
            match_dfs.append(extended.select(columns))
            matches = extended.filter(col("entries") >= _PREFIX_GROWTH_FACTOR)
        longest_first = Window.partitionBy("sequence").orderBy("position", desc("lcp"))
        is_superseded = lag("position").over(longest_first).eqNullSafe(col("position"))
        return (
            union_all(match_dfs)
            .withColumn("outdone", is_superseded)
            .filter("NOT outdone")
            .select(columns)
        )

    def _looked_up(
        self, pairs: DataFrame, output_col: str, sequence: Column, position: Column
    ) -> DataFrame:
        join_keys = {"wanted_sequence": sequence, "wanted_position": position}
        lookup = self._named.select("sequence", "position", suffix_key()).toDF(
            *join_keys, output_col
        )
        return (
            pairs.withColumns(join_keys).join(lookup, list(join_keys)).drop(*join_keys)
        )


def _named(symbols: DataFrame, stage_fn: Stage) -> DataFrame:
    run_window = Window.partitionBy("sequence", "stretch")
    with_lengths = symbols.withColumn(
        "stretch", col("position") - row_number().over(_sequence_window())
    ).withColumns(
        {
            "length": F.max("position").over(run_window) - col("position") + 1,
            "stretch_length": count("*").over(run_window),
            "name": array("symbol"),
        }
    )
    suffixes, max_length = stage_and_observe(
        _apply_prefix_doubling(with_lengths.drop("stretch"), 1),
        F.max("length"),
        stage_fn,
    )
    span, completed_dfs = _PREFIX_GROWTH_FACTOR, []
    while span < (max_length or 0):
        completed_dfs.append(suffixes.filter(col("stretch_length") <= span))
        remaining = suffixes.filter(col("stretch_length") > span)
        suffixes = stage_fn(
            _apply_prefix_doubling(remaining.join(_ranks(remaining), "prefix"), span)
        )
        span *= _PREFIX_GROWTH_FACTOR
    return union_all([*completed_dfs, suffixes]).drop("prefix", "stretch_length")


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("sequence").orderBy("position")


def _apply_prefix_doubling(df: DataFrame, span: int) -> DataFrame:
    """Expand each `symbol`, which represents `span` input symbols, into a `prefix` and append the new entries to `name`."""
    df = df.withColumn("prefix", array("symbol"))
    for step in range(_DOUBLINGS_PER_SORT):
        offset = span << step
        doubled_prefix = concat(
            "prefix", lead("prefix", offset).over(_sequence_window())
        )
        df = df.withColumn(
            "prefix",
            when(col("length") > offset, doubled_prefix).otherwise(col("prefix")),
        )
    return df.withColumn(
        "name", concat("name", F.slice("prefix", 2, _PREFIX_GROWTH_FACTOR))
    ).drop("symbol")


def _ranks(df: DataFrame) -> DataFrame:
    """Map each distinct `prefix` to a new `symbol`. The ids follow prefix order but are not consecutive.

    The prefixes are distinct and sorted, so the ids are stable if a partition is recomputed.
    """
    return (
        df.select("prefix")
        .distinct()
        .orderBy("prefix")
        .withColumn("symbol", monotonically_increasing_id())
    )


def _extend_lcp(pairs: DataFrame, enough: str) -> DataFrame:
    """Increase `lcp` by the length that the names of `own` and `other` prove equal.

    If the match may extend further, `onward` holds the location at which to resume.
    """
    own = col("own")
    other = col("other")
    matching_entries = col("agreeing")
    step = col("step")
    first_mismatch = array_position(
        zip_with(own["name"], other["name"], lambda a, b: a.eqNullSafe(b)), False
    )
    # After its first entry, a name has this many entries for each block size.
    entries_per_level = _PREFIX_GROWTH_FACTOR - 1
    covered_length = ((matching_entries - 1) % entries_per_level + 1) * F.pow(
        lit(_PREFIX_GROWTH_FACTOR), floor((matching_entries - 1) / entries_per_level)
    )
    matched_length = (
        when(matching_entries < 0, own.length)
        .when(matching_entries > 0, covered_length.cast("int"))
        .otherwise(0)
    )
    may_extend = (
        (step >= _PREFIX_GROWTH_FACTOR)
        & (step < least(own.length, other.length))
        & (col("lcp") < col(enough))
    )
    next_location = struct(
        other.sequence.alias("sequence"), (other.position + step).alias("position")
    )
    return (
        pairs.withColumn("agreeing", first_mismatch - 1)
        .withColumn("step", matched_length)
        .withColumn("lcp", col("lcp") + step)
        .withColumn("onward", when(may_extend, next_location))
        .drop("own", "other", "agreeing", "step")
    )
