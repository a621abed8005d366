"""Extract numeric leaf values from nested JSON objects.

Most documents are parsed in the JVM as variants. Variants preserve neither key order nor duplicate keys, so
documents with duplicate leaf names fall back to a Python parser, as do deeply nested or malformed documents.
"""

import json
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from promotide.tasks import register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_JVM_DEPTH = 4
_LEAVES_TYPE = pa.list_(pa.struct({"name": pa.string(), "value": pa.float64()}))
_STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]++|\\.)*+"?|[\[\]{}])', re.DOTALL)


def _reject_json_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _parse_containers(text: str) -> list[tuple | list]:
    """Parse each object and array separately, outermost last, to handle any depth without recursion.

    Objects become tuples of key-value pairs to preserve duplicate keys. Nested containers are stored as ``[index]``.
    """

    def parse(tokens: list[str]) -> tuple | list:
        return json.loads(
            "".join(tokens),
            object_pairs_hook=tuple,
            parse_int=float,
            parse_constant=_reject_json_constant,
        )

    containers, stack = [], [[]]
    for token in _STRING_OR_BRACKET.split(text):
        if token in ("{", "["):
            stack.append([token])
        elif token in ("}", "]") and len(stack) > 1:
            containers.append(parse([*stack.pop(), token]))
            stack[-1].append(f"[{len(containers) - 1}]")
        else:
            stack[-1].append(token)
    [top_level_tokens] = stack
    parse(top_level_tokens)
    return containers


def _extract_numeric_leaves(text: str) -> list[tuple[str, float]]:
    try:
        containers = _parse_containers(text)
    except ValueError:
        return []
    leaves, path = {}, []
    stack = [iter(root) for root in containers[-1:] if isinstance(root, tuple)]
    while stack:
        for key, value in stack[-1]:
            if isinstance(value, float):
                # JSON escapes can produce unpaired surrogates, which Spark strings cannot represent.
                leaves[".".join([*path, key]).encode(errors="replace").decode()] = value
            elif isinstance(value, list) and isinstance(
                child := containers[int(value[0])], tuple
            ):
                stack.append(iter(child))
                path.append(key)
                break
        else:
            del stack[-1], path[-1:]
    return list(leaves.items())


def fast_path_leaves_sql(text: str) -> str:
    """Build SQL that extracts the leaves of column ``text``, or yields null if the Python fallback is needed."""
    # The parser ignores trailing content. Detect it by appending a sentinel the text cannot contain: its own MD5.
    wrapped = f"""try_cast(try_parse_json('[' || {text} || ',"' || md5({text}) || '"]') AS array<variant>)"""
    is_valid = f"array_size(parts) = 2 AND try_cast(parts[1] AS string) = md5({text})"

    def build_entries_sql(variant: str, prefix: str) -> str:
        entries = f"map_entries(try_cast({variant} AS map<string, variant>))"
        return f"transform({entries}, entry -> ({prefix} || entry.key AS name, entry.value AS value))"

    nodes = build_entries_sql("parts[0]", "''")
    children = build_entries_sql("node.value", "node.name || '.'")
    for _ in range(_MAX_JVM_DEPTH - 1):
        nodes = (
            f"flatten(transform({nodes}, node -> coalesce({children}, array(node))))"
        )
    candidates = f"filter({nodes}, node -> left(schema_of_variant(node.value), 3) IN ('BIG', 'DEC', 'DOU', 'OBJ'))"
    leaves = f"transform({candidates}, node -> (node.name AS name, try_cast(node.value AS double) AS value))"
    # Objects beyond the depth limit have a null value. The single-element arrays only bind values to lambda variables.
    is_simple = "forall(found, leaf -> leaf.value IS NOT NULL) AND size(array_distinct(found.name)) = size(found)"
    return f"get(filter(transform(array({wrapped}), parts -> IF({is_valid}, {leaves}, NULL)), found -> {is_simple}), 0)"


def with_numeric_leaves(df: DataFrame, text: str) -> DataFrame:
    """Add ``leaves``, an array with the ``name`` (dotted key path) and ``value`` of numeric leaves at any depth.

    For duplicate names, the last value is kept. Text that is not a single complete JSON object yields no leaves.
    """

    @F.arrow_udf("array<struct<name: string, value: double>>")
    def extract_leaves_udf(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        leaves = pa.array(
            [*map(_extract_numeric_leaves, encoded.dictionary.to_pylist()), []],
            _LEAVES_TYPE,
        )
        return leaves.take(encoded.indices.fill_null(len(leaves) - 1))

    fallback_text = F.when(F.col("leaves").isNull(), F.make_valid_utf8(text))
    return df.withColumn("leaves", F.expr(fast_path_leaves_sql(text))).withColumn(
        "leaves", F.coalesce("leaves", extract_leaves_udf(fallback_text))
    )
