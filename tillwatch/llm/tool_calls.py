"""Convert chat logs with tool calls to validated, ordered, canonical JSON, using only built-in functions.

A log has one row per message: ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` and
``tool_call_id``. A call has an ``id``, the tool's ``name``, its ``arguments`` as JSON text and the ids
of the calls it ``depends_on``. A message with the role ``tool`` is the result of the call that its
``tool_call_id`` references. Ids are scoped to a conversation.

Conversations are never grouped into a single partition: every join is many-to-one on conversation and
id, and positions are computed in buckets of turns. Events are shuffled unparsed, as a ``name`` and a
``body``, and are validated and serialized after ordering.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions import to_columns
from tillwatch.llm.json_schemas import Schema, find_violations
from tillwatch.llm.numbering import with_position
from tillwatch.operators.joins import join_lookup
from tillwatch.session import materialize, union_all

CALLS_TYPE = "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
LOG_SCHEMA = f"conv_id bigint, turn bigint, role string, text string, tool_calls {CALLS_TYPE}, tool_call_id string"

_TURNS_PER_SECTION = 256

# For each call in a message, the indexes of its dependencies within that message.
_CALL_DEPENDENCIES = """transform(tool_calls, call -> filter(
    sequence(0, size(tool_calls) - 1), other -> array_contains(call.depends_on, tool_calls[other].id)))"""

# Kahn's algorithm: each round emits, in input order, the calls whose dependencies have all been emitted.
_TOPOLOGICAL_ORDER = """aggregate(waits_for, CAST(array() AS array<int>), (released, round) -> IF(
    size(released) = size(waits_for),
    released,
    concat(released, filter(array_except(sequence(0, size(waits_for) - 1), released),
                            call -> forall(waits_for[call], other -> array_contains(released, other))))))"""


def link_tool_calls(log: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    """Return one row per message, call and result: ``conv_id``, ``position``, ``turn``, ``kind``, ``call_id``,
    ``problems`` and ``json``. ``tools`` maps each tool name to the JSON Schema of its arguments.

    Positions are consecutive from 0 and in topological order: a message, then its calls, each after its
    dependencies and directly followed by its result, wherever that was logged. Ties keep their input
    order; messages in the same turn are ordered by content hash, and null turns sort first.
    ``json`` has sorted keys at every depth and adds no whitespace or null fields.

    No rows are dropped; validation errors are listed in ``problems``:

    - calls: ``no_id``, ``repeated_id``, ``unanswered``, ``circular_dependency`` (ordered after the others),
      ``unmet_dependency`` (not found in this message or an earlier turn), ``unknown_tool``,
      ``malformed_arguments`` (null or invalid JSON; kept as a string), or any schema violation;
    - results: ``orphan`` (stays at its turn), ``repeated_result`` or ``before_call``.

    Duplicate rows are kept, so their ids count as repeated. Results from the first turn that answers an id
    follow its first call. Later results stay at their own turns, so a log that reuses ids keeps its order.
    A null ``conv_id`` is treated as a regular conversation, texts are never truncated, and other columns
    are ignored. Empty input returns no rows.
    """
    content_hash = F.xxhash64("role", "text", "tool_calls", "tool_call_id")
    log = log.select(
        "conv_id",
        "turn",
        "role",
        "text",
        "tool_calls",
        "tool_call_id",
        content_hash.alias("message"),
    )
    calls = _extract_calls(log)
    results = _extract_results(log)
    links = materialize(_aggregate_links(calls, results))
    invalid_links = materialize(_find_invalid_links(calls, links))

    events = union_all(
        [
            _message_events(log),
            _call_events(join_lookup(calls, invalid_links, "link", "left")),
            _result_events(
                join_lookup(results, links.hint("shuffle_hash"), "link", "left")
            ),
        ]
    )
    turn_bucket = F.floor(F.col("place.turn") / _TURNS_PER_SECTION)
    # Only results can share a sort key without being identical.
    result_tiebreaker = F.when(F.col("kind") == "result", F.xxhash64("body"))
    return _serialize_events(
        with_position(
            events, "conv_id", turn_bucket, "place", "kind", "turn", result_tiebreaker
        ),
        tools,
    )


def _call_join_key(call_id: str) -> str:
    return f"IF({call_id} IS NULL, NULL, named_struct('conv_id', conv_id, 'id', {call_id}))"


def _place(step: str = "0") -> str:
    return f"named_struct('turn', turn, 'message', message, 'step', CAST({step} AS BIGINT))"


def _extract_calls(log: DataFrame) -> DataFrame:
    call_messages = log.filter("size(tool_calls) > 0").withColumn(
        "waits_for", F.expr(_CALL_DEPENDENCIES)
    )
    call_messages = call_messages.withColumn(
        "released", F.expr(_TOPOLOGICAL_ORDER)
    ).withColumn("own_ids", F.col("tool_calls.id"))
    calls = call_messages.selectExpr("*", "posexplode(tool_calls) AS (written, call)")
    return calls.withColumn(
        "step", F.array_position("released", F.col("written"))
    ).selectExpr(
        "conv_id",
        "turn",
        "call",
        f"{_call_join_key('call.id')} AS link",
        f"{_place('IF(step > 0, step, size(own_ids) + written + 1)')} AS place",
        "step = 0 AS is_circular",
        "array_except(array_compact(call.depends_on), own_ids) AS earlier_ids",
    )


def _extract_results(log: DataFrame) -> DataFrame:
    return log.filter("role = 'tool'").selectExpr(
        "conv_id",
        "turn",
        "text",
        "tool_call_id",
        f"{_call_join_key('tool_call_id')} AS link",
        f"{_place()} AS place",
    )


def _aggregate_links(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return one row per call id, with its first call, first result turn, and call and result counts."""
    references = union_all(
        [calls.select("link", "place"), results.select("link", "turn")], pad=True
    )
    links = (
        references.filter("link IS NOT NULL")
        .groupBy("link")
        .agg(
            *to_columns("min(place) AS first_call", "count(place) AS n_calls"),
            *to_columns(
                "min(turn) AS first_answer", "count_if(place IS NULL) AS n_results"
            ),
        )
    )
    return links.filter("n_calls > 0")


def _find_invalid_links(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per call id that is duplicated, unanswered or has an unmet dependency.

    Valid calls need no data from their link, so they are omitted.
    """
    dependencies = calls.filter("link IS NOT NULL").selectExpr(
        "*", "explode(earlier_ids) AS needed"
    )
    dependencies = dependencies.selectExpr(
        "link AS needy", "turn", f"{_call_join_key('needed')} AS link"
    )
    dependencies = join_lookup(dependencies, links.hint("shuffle_hash"), "link", "left")
    unmet = dependencies.filter("(first_call.turn < turn) IS NOT TRUE").selectExpr(
        "needy AS link", "true AS is_unmet"
    )
    link_flags = links.selectExpr(
        "link", "n_calls > 1 AS is_repeated", "n_results = 0 AS is_unanswered"
    )
    invalid_links = union_all(
        [link_flags.filter("is_repeated OR is_unanswered"), unmet], pad=True
    )
    return invalid_links.groupBy("link").agg(
        *(F.bool_or(flag).alias(flag) for flag in invalid_links.drop("link").columns)
    )


def _message_events(log: DataFrame) -> DataFrame:
    messages = log.filter("role IS DISTINCT FROM 'tool'").withColumn(
        "place", F.expr(_place())
    )
    return _to_events(
        messages, "message", _true_condition_names(), name="role", body="text"
    )


def _call_events(calls: DataFrame) -> DataFrame:
    problems = _true_condition_names(
        no_id=F.isnull("link"),
        repeated_id=F.col("is_repeated"),
        unanswered=F.isnull("link") | F.col("is_unanswered"),
        circular_dependency=F.col("is_circular"),
        unmet_dependency=F.col("is_unmet"),
    )
    return _to_events(
        calls,
        "call",
        problems,
        call_id="call.id",
        name="call.name",
        body="call.arguments",
    )


def _result_events(results: DataFrame) -> DataFrame:
    problems = _true_condition_names(
        orphan=F.isnull("first_call"),
        repeated_result=F.col("n_results") > 1,
        before_call=F.col("turn") < F.col("first_call.turn"),
    )
    is_later = "turn > greatest(first_answer, first_call.turn)"
    repositioned = results.withColumn(
        "place", F.expr(f"IF({is_later}, place, coalesce(first_call, place))")
    )
    return _to_events(
        repositioned, "result", problems, call_id="tool_call_id", body="text"
    )


def _true_condition_names(**conditions: Column) -> Column:
    """Return an array column with the names of the conditions that are true."""
    return F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in conditions.items())
        ).cast("array<string>")
    )


def _to_events(
    df: DataFrame, kind: str, problems: Column, **source_columns: str
) -> DataFrame:
    """Project ``df`` to the event schema.

    ``source_columns`` maps ``call_id``, ``name`` and ``body`` to input columns. Unmapped fields are null.
    """
    string_columns = (
        F.expr(source_columns.get(field, "NULL")).cast("string").alias(field)
        for field in ("call_id", "name", "body")
    )
    return df.select(
        "conv_id",
        "turn",
        "place",
        F.lit(kind).alias("kind"),
        problems.alias("problems"),
        *string_columns,
    )


def _serialize_events(events: DataFrame, tools: Mapping[str, Schema]) -> DataFrame:
    kind, name, body, parsed = map(F.col, ("kind", "name", "body", "parsed"))
    is_call = kind == "call"
    call_problems = _true_condition_names(
        unknown_tool=is_call & (name.isNull() | ~name.isin(list(tools))),
        malformed_arguments=is_call & parsed.isNull(),
    )
    schema_violations = (
        F.when(
            (name == tool) & parsed.isNotNull(), find_violations(parsed, tools[tool])
        )
        for tool in tools
    )
    problems = F.concat(
        "problems",
        call_problems,
        F.coalesce(*schema_violations, _true_condition_names()),
    )
    # These fields are listed in sorted order and variants sort their object keys, so the JSON is canonical.
    record = F.struct(
        F.when(is_call, F.coalesce(parsed, body.cast("variant"))).alias("arguments"),
        "call_id",
        F.when(~is_call, body).alias("content"),
        F.when(is_call, name).alias("name"),
        F.when(~is_call, name).alias("role"),
        kind.alias("type"),
    )
    json = F.to_json(record, {"ignoreNullFields": "true"})
    return events.withColumn("parsed", F.when(is_call, F.try_parse_json(body))).select(
        "conv_id",
        "position",
        "turn",
        "kind",
        "call_id",
        problems.alias("problems"),
        json.alias("json"),
    )
