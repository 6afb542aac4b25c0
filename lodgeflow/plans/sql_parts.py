"""DuckDB SQL fragments restating the jobs' rules.

The reference SQL kept beside each job is assembled from these fragments.  It
is an independent second statement of what a job returns, run by DuckDB over
the same tables registered as views under their own names; the tests compare
each Spark job with it.
"""

from __future__ import annotations

from lodgeflow.schemas import PROPERTY_GROUPS, ROOM_GROUPS


def elements(struct: str, groups: list[str]) -> str:
    """Non-null elements of all groups of a struct, in group order."""
    lists = ", ".join(f'coalesce({struct}."{g}", [])' for g in groups)
    return f"list_filter(flatten([{lists}]), lambda x: x IS NOT NULL)"


PROP_ELEMENTS = elements("propertyAmenities", PROPERTY_GROUPS)
ROOM_ELEMENTS = elements("roomAmenities", ROOM_GROUPS)
ALL_ELEMENTS = f"list_concat({PROP_ELEMENTS}, {ROOM_ELEMENTS})"
# Lower-cased property text, ", ", room text.
COMBINED_TEXT = (f"lower(array_to_string({PROP_ELEMENTS}, ', ') || ', ' || "
                 f"array_to_string({ROOM_ELEMENTS}, ', '))")
TOKENS = f"regexp_split_to_array({COMBINED_TEXT}, ',\\s*')"


def snake(x: str) -> str:
    return (f"lower(regexp_replace(regexp_replace(trim({x}), '\\s*\\([^)]*\\)', '', 'g'), "
            f"'[ /_-]+', '_', 'g'))")


def initcap(x: str) -> str:
    return (f"array_to_string(list_transform(string_split(lower({x}), ' '), "
            f"lambda w: upper(w[1]) || w[2:]), ' ')")


def distinct_in_order(lst: str) -> str:
    return f"list_filter({lst}, lambda x, i: list_position({lst}, x) = i)"


def property_key(raw: str) -> str:
    t = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({t}, '[0-9]+') THEN try_cast({t} AS BIGINT) END"


MAPPING_VALUES_CTE = """mapping_values AS (
  SELECT amenity,
         CASE WHEN json_type(categories_json) = 'ARRAY'
              THEN from_json(categories_json, '["VARCHAR"]')
              ELSE [json_extract_string(categories_json, '$')] END AS cats
  FROM amenity_categories)"""

MAPPING_LAST_MAP_CTE = """mapping_last AS (
  SELECT map(list(amenity), list(cats[-1])) AS m FROM mapping_values WHERE len(cats) > 0)"""


def last_wins(keys: str, default: str = "'Other'") -> str:
    """Categories of a key list with the last-wins rule, distinct in first-seen order.
    Needs ``mapping_last`` joined in as ``ml``."""
    mapped = f"list_transform({keys}, lambda k: coalesce(map_extract_value(ml.m, k), {default}))"
    return distinct_in_order(mapped)
