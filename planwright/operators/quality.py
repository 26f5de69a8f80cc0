"""Data-quality checks: each returns a DataFrame of violations or counts, never raises."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from planwright.functions.values import parse_number, period_grain
from planwright.session import cut_lineage
from planwright.spec import AXIS_RAW_COLUMN, DIMENSION_MODELS, RAW_CELL_COLUMNS

COORDINATES = RAW_CELL_COLUMNS[:6]


def _distinct_count_with_null(c: Column) -> Column:
    """Distinct values with NULL counted as one more value."""
    return F.count_distinct(c) + F.max(c.isNull()).cast("bigint")


def model_test_counts(df: DataFrame, model: str, not_null: list[str], accepted: dict[str, list[str]]) -> DataFrame:
    """Not-null and accepted-values failures of one table in a single aggregate, one row per test."""
    aggs = [F.count_if(F.col(c).isNull()).alias(f"nn_{c}") for c in not_null]
    aggs += [
        F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values)).alias(f"av_{c}") for c, values in accepted.items()
    ]
    wide = df.agg(*aggs, F.count(F.lit(1)).alias("_rows"))
    tests = [(f"nn_{c}", c, "not_null") for c in not_null] + [(f"av_{c}", c, "accepted_values") for c in accepted]
    per_test = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(t).alias("test"), F.col(name).cast("bigint").alias("failures"))
        for name, c, t in tests
    ]))
    return wide.select(F.lit(model).alias("model"), per_test.alias("_t"), F.col("_rows").alias("table_rows")).select(
        "model", "_t.column", "_t.test", "_t.failures", "table_rows"
    )


def check_not_null(df: DataFrame, model: str, columns: list[str]) -> DataFrame:
    """Rows where each column is NULL, one row per column."""
    return model_test_counts(df, model, columns, {}).drop("table_rows")


def check_accepted_values(df: DataFrame, model: str, column: str, values: list[str]) -> DataFrame:
    """Rows whose column is neither NULL nor one of `values`."""
    return model_test_counts(df, model, [], {column: values}).drop("table_rows")


def run_model_tests(cube: DataFrame, wide: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The eighteen declarative tests over the built tables, failing or not, with each table's row count.

    One aggregate per table computes all of its tests and its row count.
    """
    parts = [
        model_test_counts(cube, "build_cube", ["period", "version", "measure"], {}),
        model_test_counts(wide, "build_wide_cube", ["period", "version", "project"], {}),
    ]
    for dim in ("period", "version", "project", "org", "resource", "measure"):
        parts.append(model_test_counts(dims[dim], DIMENSION_MODELS[dim], ["child"], {"type": ["C", "N"]}))
    return reduce(DataFrame.unionByName, parts).withColumn("passed", F.col("failures") == 0)


def check_parse_rate(cells: DataFrame) -> DataFrame:
    """Per raw measure label: missing values, unparsable values, zeros and the parse rate."""
    num = parse_number("value_text")
    out = cells.groupBy(F.col("measure_label").alias("measure")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.count_if(F.col("value_text").isNull()).alias("null_values"),
        F.count_if(F.col("value_text").isNotNull() & num.isNull()).alias("unparsable"),
        F.count_if(num == 0).alias("zero_values"),
    )
    return out.withColumn(
        "parse_rate", (F.col("cells") - F.col("null_values") - F.col("unparsable")) / F.col("cells")
    )


GRAINS = ("month", "other", "year", "ytd", "ytg")  # sorted, as listed in the report


def check_additivity(cube: DataFrame) -> DataFrame:
    """Cube groups whose rows mix period grains, so a plain sum would double count.

    One flag per grain (five partial maxima) instead of a distinct count, so the
    aggregate reduces map-side however many rows a group holds.
    """
    grain = period_grain("period")
    flags = cube.groupBy("version", "project", "org", "resource", "measure").agg(
        *[F.max(grain == g).alias(f"_{g}") for g in GRAINS]
    )
    count = reduce(lambda a, b: a + b, [F.col(f"_{g}").cast("int") for g in GRAINS])
    listed = F.concat_ws(",", *[F.when(F.col(f"_{g}"), F.lit(g)) for g in GRAINS])
    return flags.select(
        "version", "project", "org", "resource", "measure", count.alias("grains"), listed.alias("grain_list")
    ).filter(F.col("grains") > 1)


def check_join_fanout(lookups: dict[str, DataFrame]) -> DataFrame:
    """Members with more than one distinct attribute tuple among their edges.

    `lookups` maps a dimension name to a DataFrame of (member, attributes...) rows.
    """
    parts = []
    for name, df in lookups.items():
        attrs = [c for c in df.columns if c != "member"]
        tuples = df.select("member", F.struct(*attrs).alias("_t")).distinct()
        parts.append(
            tuples.groupBy("member").agg(F.count(F.lit(1)).alias("variants"))
            .filter(F.col("variants") > 1)
            .select(F.lit(name).alias("dimension"), "member", "variants")
        )
    return reduce(DataFrame.unionByName, parts)


def _coordinate_pairs(cells: DataFrame) -> DataFrame:
    """(axis, member) for each coordinate of each cell, from one scan."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("axis"), F.col(c).alias("member")) for c in COORDINATES]))
    return cells.select(pairs.alias("_p")).select("_p.axis", "_p.member")


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """(axis, member) for every child member of every dimension, axis named by the raw cube column."""
    parts = [
        df.select(F.lit(AXIS_RAW_COLUMN[name]).alias("axis"), F.col("child_member").alias("member")).distinct()
        for name, df in dims.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def orphan_members(cells: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Coordinates used in the facts but missing from their dimension, with the cells carrying them."""
    used = _coordinate_pairs(cells).filter(F.col("member").isNotNull()).groupBy("axis", "member").agg(
        F.count(F.lit(1)).alias("cells")
    )
    return used.join(dimension_members(dims), ["axis", "member"], "left_anti")


def duplicate_cells(cells: DataFrame) -> DataFrame:
    """Cells exported more than once: exact repeats versus conflicting values.

    Only rows whose coordinates repeat (found by a hash count) are grouped exactly.
    """
    out = rows_of_repeated_keys(cells, COORDINATES).groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("rows"),
        _distinct_count_with_null(F.col("value_text")).alias("distinct_values"),
        F.max(parse_number("value_text")).alias("max_value"),
    ).filter(F.col("rows") > 1)
    return out.select(
        *COORDINATES, "rows", "distinct_values",
        F.when(F.col("distinct_values") == 1, F.lit("exact")).otherwise(F.lit("conflicting")).alias("kind"),
        "max_value",
    )


def rows_of_repeated_keys(df: DataFrame, keys) -> DataFrame:
    """Rows whose `keys` tuple occurs more than once (a superset, made exact by the caller)."""
    return rows_of_keys(df, keys, repeated_key_bits(df, keys))


def rows_of_keys(df: DataFrame, keys, bits: DataFrame) -> DataFrame:
    """Rows whose `keys` tuple is in the bit map `bits` (a superset, made exact by the caller), found without a shuffle."""
    return df.join(F.broadcast(bits), _block(keys)).where(_bit_is_set(keys)).select(*df.columns)


def repeated_key_bits(df: DataFrame, keys) -> DataFrame:
    """A bit map of the `keys` tuples that occur more than once, see `key_bits`.

    Each row is first reduced to a 64-bit hash of its keys and the hashes are counted:
    one long per row crosses the shuffle instead of the key columns, and a hot key
    collapses map-side.
    """
    counts = df.groupBy(F.xxhash64(*keys).alias("_h")).agg(F.count(F.lit(1)).alias("_n"))
    return _bits_of_hashes(counts.filter(F.col("_n") > 1))


def key_bits(df: DataFrame, keys) -> DataFrame:
    """A bit map of the `keys` tuples of `df`: one of 2^28 bits is set for each.

    It takes 32 MB at most, whatever the number of tuples, so it can be sent to every task
    and large tables are searched for a few keys without a shuffle. A set bit may also stand for
    other tuples, so what it finds is a superset.
    """
    return _bits_of_hashes(df.select(F.xxhash64(*keys).alias("_h")))


def _bits_of_hashes(hashes: DataFrame) -> DataFrame:
    h = F.col("_h")
    words = hashes.groupBy(_part(h, 12, 16).alias("_block"), _part(h, 6, 6).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _part(h, 0, 6))).alias("_set")
    )
    blocks = words.groupBy("_block").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_set"))).alias("_map"))
    filled = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.col("_map")[i], F.lit(0).cast("bigint")))
    return cut_lineage(blocks.select("_block", filled.alias("_words")))


def _part(h: Column, low: int, bits: int) -> Column:
    return F.shiftrightunsigned(h, low).bitwiseAND(F.lit(2**bits - 1)).cast("int")


def _block(keys) -> Column:
    return F.col("_block") == _part(F.xxhash64(*keys), 12, 16)


def _bit_is_set(keys) -> Column:
    h = F.xxhash64(*keys)
    word = F.get("_words", _part(h, 6, 6))
    return F.coalesce(F.call_function("shiftright", word, _part(h, 0, 6)).bitwiseAND(F.lit(1)) == 1, F.lit(False))


def classify_raw_cells(cells: DataFrame, dims: dict[str, DataFrame], placeholder: str = "~") -> DataFrame:
    """Every raw cell with `reason`, the first check it fails, or NULL when it passes.

    Cells exported more than once are found from a hash count of the six
    coordinates; only their rows, usually few, are grouped exactly, once on the
    coordinates (do the values conflict: min differs from max, or NULL beside
    values) and once on all seven columns (which copy passes: the smallest row id).
    Those rows are stored once and joined to both results; all others are never shuffled. A
    group of copies holding a large share of all rows is reduced map-side.
    """
    ided = cells.withColumn("_id", F.monotonically_increasing_id())
    marked = ided.join(F.broadcast(repeated_key_bits(cells, COORDINATES)), _block(COORDINATES), "left").select(
        *ided.columns, _bit_is_set(COORDINATES).alias("_again")
    )
    repeated = cut_lineage(marked.filter("_again").drop("_again"))
    multi = repeated.groupBy(*COORDINATES).agg(
        F.count(F.lit(1)).alias("_n"),
        (
            (F.min("value_text") != F.max("value_text"))
            | (F.max(F.col("value_text").isNull()) & F.max(F.col("value_text").isNotNull()))
        ).alias("_conflict"),
    ).filter(F.col("_n") > 1).select(*[F.col(c).alias(f"_k_{c}") for c in COORDINATES], "_conflict")
    same_cell = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_k_{c}")) for c in COORDINATES])
    copies = repeated.groupBy(*RAW_CELL_COLUMNS).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_copies")
    ).filter(F.col("_copies") > 1).select(*[F.col(c).alias(f"_c_{c}") for c in RAW_CELL_COLUMNS], "_first")
    same_row = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_c_{c}")) for c in RAW_CELL_COLUMNS])
    again = repeated.join(copies, same_row, "left").select(*RAW_CELL_COLUMNS, "_id", "_first")
    again = again.join(multi, same_cell, "left").select(*RAW_CELL_COLUMNS, "_id", "_first", "_conflict")
    rows = marked.filter("NOT _again").drop("_again").unionByName(again, allowMissingColumns=True)
    known = []
    for name, df in dims.items():
        column = AXIS_RAW_COLUMN[name]
        flag = f"_known_{column}"
        members = df.select(F.col("child_member").alias(flag + "_m")).distinct().withColumn(flag, F.lit(True))
        # a list of member names is small beside the cells, which then need no shuffle
        rows = rows.join(F.broadcast(members), rows[column] == members[flag + "_m"], "left").drop(flag + "_m")
        known.append(F.coalesce(F.col(flag), F.lit(False)))
    num = parse_number("value_text")
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COORDINATES])
    all_known = reduce(lambda a, b: a & b, known)
    reason = (
        F.when(any_null, F.lit("null_coordinate"))
        .when(F.col("period_code") == placeholder, F.lit("placeholder_period"))
        .when(~all_known, F.lit("unknown_member"))
        .when(num.isNull(), F.lit("bad_value"))
        .when(num == 0, F.lit("zero_value"))
        .when(F.col("_first").isNotNull() & (F.col("_id") != F.col("_first")), F.lit("repeated_row"))
        .when(F.col("_conflict"), F.lit("conflicting_cell"))
    )
    return rows.select(*RAW_CELL_COLUMNS, reason.alias("reason"))


def mend_cells(cells: DataFrame, measure_dim: DataFrame) -> DataFrame:
    """Every raw cell with `measure`, `value_num` and `repair`, the repairs its label and number needed.

    A label outside the catalogue is mended when it is one catalogued label in other letter
    case or with white space around it; a number when only its decimal point is a comma.
    """
    members = measure_dim.select(F.col("child_member").alias("_member")).distinct()
    spellings = members.groupBy(F.lower("_member").alias("_spelling")).agg(
        F.min("_member").alias("_meant"), F.count(F.lit(1)).alias("_members")
    ).filter(F.col("_members") == 1).drop("_members")
    edges = r"(?U)^\s+|\s+$"
    text = F.regexp_replace("value_text", edges, "")
    comma = F.coalesce(text.rlike(r"^-?[0-9]+,[0-9]+\z"), F.lit(False))
    # the catalogue is a fixed list of measures
    rows = cells.join(F.broadcast(members), F.col("measure_label") == F.col("_member"), "left").join(
        F.broadcast(spellings), F.lower(F.regexp_replace("measure_label", edges, "")) == F.col("_spelling"), "left"
    )
    label = F.col("_member").isNull() & F.col("_meant").isNotNull()
    repairs = F.concat_ws(",", F.when(label, F.lit("label")), F.when(comma, F.lit("value")))
    return rows.select(
        *cells.columns,
        F.coalesce("_member", "_meant").alias("measure"),
        F.when(comma, F.replace(text, F.lit(","), F.lit(".")).try_cast("double")).otherwise(parse_number("value_text")).alias("value_num"),
        F.when(label | comma, repairs).alias("repair"),
    )


def repair_cells(cells: DataFrame, dims: dict[str, DataFrame], placeholder: str = "~") -> DataFrame:
    """The raw cells that a repair makes valid, with `measure`, `value_num`, `repair` and `clash`.

    `clash` says that another row, mended likewise, gives the same cell a different number.
    Only cells that some repaired row belongs to are grouped.
    """
    mended = mend_cells(cells, dims["measure"])
    won = mended.filter(
        F.col("repair").isNotNull() & F.col("measure").isNotNull() & (F.col("value_num") != 0) & (F.col("period_code") != placeholder)
    )
    for name, df in dims.items():
        if name != "measure":
            column = AXIS_RAW_COLUMN[name]
            won = won.join(F.broadcast(df.select(F.col("child_member").alias(column)).distinct()), column, "left_semi")
    won = cut_lineage(won)
    cell = [*COORDINATES[:5], "measure"]
    numbers = rows_of_keys(mended, cell, key_bits(won, cell)).groupBy(*cell).agg(
        (F.min("value_num") != F.max("value_num")).alias("clash")
    )
    return won.join(numbers, cell).select(*cells.columns, "measure", "value_num", "repair", "clash")


def measure_coverage(cells: DataFrame, measure_dim: DataFrame) -> DataFrame:
    """Catalogued leaf measures with how many fact rows carry each label exactly."""
    parents = (
        measure_dim.select(F.col("parent_member").alias("measure"))
        .filter(F.col("measure").isNotNull() & (F.col("measure") != ""))
        .distinct()
    )
    leaves = measure_dim.select(F.col("child_member").alias("measure")).distinct().join(
        F.broadcast(parents), "measure", "left_anti"
    )
    counts = cells.groupBy(F.col("measure_label").alias("measure")).agg(F.count(F.lit(1)).alias("_n"))
    out = leaves.join(counts, "measure", "left")
    return out.select(
        "measure", (F.coalesce(F.col("_n"), F.lit(0)) > 0).alias("present"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("cells"),
    )


def table_census(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and filled values of every column of every table, columns in file order."""
    parts = []
    for name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count(F.col(f"`{f.name}`")).alias(f"_c{i}") for i, f in enumerate(fields)],
        )
        per_column = F.explode(F.array(*[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.col(f"_c{i}").alias("filled_count"),
            )
            for i, f in enumerate(fields)
        ]))
        parts.append(
            counts.select(F.lit(name).alias("table_name"), F.col("_rows").alias("row_count"), per_column.alias("_p"))
            .select("table_name", "_p.column_name", F.col("_p.position").cast("int").alias("position"),
                    "_p.data_type", F.col("row_count").cast("bigint").alias("row_count"),
                    F.col("_p.filled_count").cast("bigint").alias("filled_count"))
        )
    return reduce(DataFrame.unionByName, parts)


def preview_rows(tables: dict[str, DataFrame], n: int = 10) -> DataFrame:
    """The first n rows of each table ordered by all columns (NULLs first), as JSON objects.

    A distributed top-n per table; NULL columns are left out of the JSON.
    """
    from pyspark.sql import Window

    parts = []
    for name, df in tables.items():
        order = [F.col(f"`{c}`").asc_nulls_first() for c in df.columns]
        head = df.orderBy(*order).limit(n)
        parts.append(
            head.select(
                F.lit(name).alias("table_name"),
                F.row_number().over(Window.orderBy(*order)).cast("int").alias("row_number"),
                F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])).alias("row_json"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def stored_total_drift(cube: DataFrame, non_additive: tuple[str, ...]) -> DataFrame:
    """Stored year and month-to-date cells beside the sum of the month cells they stand for.

    Only additive measures are compared. Cells come together per year, where there are at
    most 12 months, 12 month-to-date nodes and the year itself; each stored node then sums the
    months it covers. One row per stored node of a cell and measure: stored value (the
    largest), computed sum, months summed and the drift.

    One shuffle by cell serves both steps. They take more room than the shuffled cells, so the
    partitions are smaller than the session's others.
    """
    cell = ["version", "project", "org", "resource", "measure"]
    additive = ~F.col("measure").isin(*non_additive) if non_additive else F.lit(True)
    is_month = F.length("period") == 7
    is_stored = F.col("period").rlike(r"^[0-9]{4}(-[0-9]{2}_YTD)?\z")
    parts = 4 * int(cube.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = cube.filter(additive & (is_month | is_stored)).select(*cell, "period", "value_num").repartition(parts, *cell)
    values = met.groupBy(*cell, "period").agg(F.max("value_num").alias("value"))
    nodes = F.sort_array(F.collect_list(F.struct("period", "value")))
    years = values.groupBy(*cell, F.substring("period", 1, 4).alias("year")).agg(nodes.alias("nodes"))

    def month(period: Column) -> Column:
        return F.substring(period, 6, 2).try_cast("int")

    months = F.filter("nodes", lambda n: (F.length(n["period"]) == 7) & month(n["period"]).between(1, 12))
    stored = F.explode(F.filter("nodes", lambda n: F.length(n["period"]) != 7)).alias("node")
    covered = F.filter("months", lambda n: month(n["period"]) <= F.coalesce(month(F.col("node.period")), F.lit(12)))
    total = F.aggregate(
        F.filter("covered", lambda n: n["value"].isNotNull()), F.lit(None).cast("double"),
        lambda total, n: F.coalesce(total, F.lit(0.0)) + n["value"],
    )
    out = years.select(*cell, stored, months.alias("months")).select(*cell, "node", covered.alias("covered"))
    return out.select(
        *cell, F.col("node.period").alias("period"), F.col("node.value").alias("stored"), total.alias("computed"),
        F.size("covered").cast("bigint").alias("months"), (F.col("node.value") - total).alias("drift"),
    )


def leaf_fact_coverage(cube: DataFrame, dims: dict[str, DataFrame], version: str) -> DataFrame:
    """Per dimension: leaves, leaves with at least one cell in `version`, and leaves without.

    One scan turns each cell of the version into its six (axis, member) pairs, which
    are made distinct (map-side first) and matched to the leaves of every dimension.
    """
    from planwright.operators.hierarchy import leaves_of

    cells = cube.filter(F.col("version") == version)
    axes = list(dims)
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("dimension"), F.col(a).alias("member")) for a in axes]))
    used = cells.select(pairs.alias("_p")).select("_p.dimension", "_p.member").distinct().withColumn("_used", F.lit(True))
    leaves = reduce(DataFrame.unionByName, [
        leaves_of(df).select(F.lit(name).alias("dimension"), "member") for name, df in dims.items()
    ])
    marked = leaves.join(used, ["dimension", "member"], "left")
    return marked.groupBy("dimension").agg(
        F.count(F.lit(1)).alias("leaves"),
        F.count_if(F.col("_used").isNotNull()).alias("with_facts"),
        F.count_if(F.col("_used").isNull()).alias("without_facts"),
    )
