"""Normalize chat data to canonical ``turns``: an array of ``role`` and ``text`` structs.

The *fingerprint* of a JSON record is a hash of its non-null paths, plus any null-valued paths that
some layout requires. A corpus has few distinct fingerprints, so the layout is resolved once per
fingerprint, in a catalog that also shows which schemas are still unmapped. Only built-in Spark
functions are used.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    floor,
    forall,
    format_string,
    from_json,
    is_variant_null,
    isnull,
    lit,
    map_entries,
    octet_length,
    raise_error,
    size,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from cohortqc.functions.arrays import evaluate_once
from cohortqc.llm.chat.layouts import STANDARD_LAYOUTS, Layout, turn
from cohortqc.llm.expressions import let
from cohortqc.operators.joins import attach_measured
from cohortqc.workspace import stored

# By default the parser rejects strings longer than 20 million characters.
_JSON_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# A parsed record is limited to 128 MB and can be four times the size of its JSON text.
_SAFE_RECORD_BYTES = 32 * 2**20
# JSON escaping can make a string six times as long.
PART_BYTES = 4 * 2**20
_TURN_OVERHEAD_BYTES = 64
_NULL_MARKER = "=null"


def build_layout_catalog(
    records: DataFrame, layouts: Mapping[str, Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Return ``paths``, ``n_records`` and ``layout`` per ``fingerprint`` of the JSON in ``record``.

    Records are traversed to the depth of the deepest required path. The first layout whose required
    paths are all non-null is chosen, falling back to the first with at least one non-null path and
    explicit nulls at the rest.
    """
    layout_matches = (
        when(matches(_required_paths(layout)), name)
        for matches in (_has_values, _has_values_or_nulls)
        for name, layout in layouts.items()
    )
    return (
        _add_fingerprints(records, layouts)
        .groupBy("fingerprint", "paths")
        .agg(count("*").alias("n_records"))
        .withColumn("layout", coalesce(*layout_matches))
    )


def with_turns(
    records: DataFrame, layouts: Mapping[str, Layout] = STANDARD_LAYOUTS
) -> DataFrame:
    """Add or replace ``fingerprint``, ``layout`` and ``turns`` for the JSON in ``record``.

    All rows are preserved, including duplicates. Layout and turns are null if the record is null,
    is invalid JSON or matches no layout. A record over Spark's 128 MB parsing limit raises an
    error, as does malformed JSON over 32 MB, because the parser does not distinguish the two.
    """
    catalog = build_layout_catalog(records, layouts)
    layout_lookup = stored(
        catalog.groupBy("fingerprint").agg(F.min("layout").alias("layout"))
    )
    turns_by_layout = (
        when(
            col("layout") == name,
            concat(*(spec.turns(col("parsed")) for spec in specs)),
        )
        for name, specs in layouts.items()
    )
    row = (
        col("row")
        .withField("fingerprint", col("fingerprint"))
        .withField("layout", col("layout"))
        .withField("turns", coalesce(*turns_by_layout))
    )
    joined = attach_measured(
        _add_fingerprints(records, layouts), layout_lookup, ["fingerprint"], "left"
    )
    return joined.select(evaluate_once(row).alias("row")).select("row.*")


def collect_turns(turn_rows: DataFrame) -> DataFrame:
    """Aggregate ``conv_id``, ``turn``, ``role`` and ``text`` rows into ``turns`` per conversation.

    Each conversation is one training example, so it becomes one row. Turns are ordered by number
    (nulls last), then by role and text. Duplicates are preserved, and null ids form one group.
    """
    return turn_rows.groupBy("conv_id").agg(_collect_sorted_turns())


def collect_turns_in_parts(
    turn_rows: DataFrame, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Like ``collect_turns``, but split conversations larger than ``part_bytes`` into several rows.

    Each row holds consecutive turns totaling at most that size plus one turn. ``part`` gives the
    row order and is null for unsplit conversations. Oversized conversations are sorted by a task
    that can spill to disk.
    """
    turn_bytes = (
        octet_length(concat_ws("", "role", "text")).cast("long") + _TURN_OVERHEAD_BYTES
    )
    turn_rows = turn_rows.select(
        struct("conv_id").alias("key"), "conv_id", "turn", "role", "text"
    )
    conversation_sizes = turn_rows.groupBy("key").agg(F.sum(turn_bytes).alias("size"))
    oversized_keys = stored(
        conversation_sizes.filter(col("size") > part_bytes).select("key")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(_sortable_turn())
    offset = (
        F.sum(turn_bytes).over(turn_window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes
    )
    oversized_rows = attach_measured(turn_rows, oversized_keys, ["key"], "left_semi")
    oversized_rows = oversized_rows.withColumn("part", floor(offset / part_bytes))
    parts = oversized_rows.groupBy("conv_id", "part").agg(_collect_sorted_turns())
    unsplit = collect_turns(
        attach_measured(turn_rows, oversized_keys, ["key"], "left_anti")
    )
    return stored(parts).unionByName(unsplit, allowMissingColumns=True)


def _sortable_turn() -> Column:
    message = turn(col("role"), col("text")).alias("said")
    return struct(isnull("turn").alias("unnumbered"), "turn", message)


def _collect_sorted_turns() -> Column:
    return sort_array(collect_list(_sortable_turn())).said.alias("turns")


def _parse_record() -> Column:
    record_bytes = octet_length("record")
    error_message = format_string(
        "A record of %d bytes is too large to parse, or is no JSON", record_bytes
    )
    raise_if_oversized = when(
        record_bytes > _SAFE_RECORD_BYTES, raise_error(error_message)
    )
    return coalesce(from_json("record", "variant", _JSON_OPTIONS), raise_if_oversized)


def _required_paths(layout: Layout) -> list[str]:
    return [path for spec in layout for path in spec.required_paths()]


def _has_values(required: list[str]) -> Column:
    return size(array_except(lit(required), "paths")) == 0


def _has_values_or_nulls(required: list[str]) -> Column:
    def is_null(path: Column) -> Column:
        return array_contains("paths", concat(path, lit(_NULL_MARKER)))

    missing_paths = array_except(lit(required), "paths")
    return (size(missing_paths) < len(required)) & forall(missing_paths, is_null)


def _add_fingerprints(records: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    required = [path for layout in layouts.values() for path in _required_paths(layout)]
    max_depth = max(path.count(".") + path.count("[]") + 1 for path in required)
    root = array(_make_node(lit(None).cast("string"), col("parsed")))
    parsed = evaluate_once(_parse_record()).alias("parsed")
    paths = array_compact(array_distinct(_descendant_paths(root, max_depth, required)))
    return (
        records.select(struct("*").alias("row"), parsed)
        .withColumn("paths", sort_array(paths))
        .withColumn("fingerprint", xxhash64("paths"))
    )


def _descendant_paths(nodes: Column, depth: int, required: list[str]) -> Column:
    def get_path(node: Column) -> Column:
        has_value = node.value.isNotNull() & ~is_variant_null(node.value)
        null_marked_path = concat(node.path, lit(_NULL_MARKER))
        return when(has_value, node.path).when(
            node.path.isin(required), null_marked_path
        )

    def collect_paths(level: Column) -> Column:
        return concat(
            transform(level, get_path), _descendant_paths(level, depth - 1, required)
        )

    children = flatten(transform(nodes, _children))
    return transform(children, get_path) if depth == 1 else let(children, collect_paths)


def _children(node: Column) -> Column:
    fields = transform(
        map_entries(try_variant_get(node.value, "$", "map<string, variant>")),
        lambda entry: _make_node(concat_ws(".", node.path, entry.key), entry.value),
    )
    elements = transform(
        try_variant_get(node.value, "$", "array<variant>"),
        lambda element: _make_node(concat_ws("", node.path, lit("[]")), element),
    )
    return coalesce(fields, elements, array())


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("path"), value.alias("value"))
