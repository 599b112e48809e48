"""Helpers for building the DuckDB SQL statements in the ``*_sql`` modules."""

SPACE = r"[\t-\r\x{85}\pZ]"


def with_ctes(select: str, **tables: str) -> str:
    """Wrap ``select`` with ``tables`` as materialized CTEs; each CTE can reference earlier ones."""
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED ({statement})" for name, statement in tables.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM ({select})"


def strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def blank_to_null(expr: str) -> str:
    return f"nullif({strip(expr)}, '')"


def collapse_whitespace(expr: str) -> str:
    return f"trim(regexp_replace({expr}, '{SPACE}+', ' ', 'g'), ' ')"


def keep_characters(expr: str, allowed_chars: str) -> str:
    return f"trim(regexp_replace({expr}, '[^{allowed_chars}]+', ' ', 'g'), ' ')"


def strip_bom(expr: str) -> str:
    return rf"regexp_replace({expr}, '^\x{{FEFF}}', '')"


def integer(expr: str, data_type: str = "INT") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS {data_type}) END"


def padded_id(prefix: str, window_spec: str, width: int = 4) -> str:
    return f"printf('{prefix}%0{width}d', row_number() OVER ({window_spec}))"


def sorted_set(array_expr: str) -> str:
    return (
        f"list_sort(list_distinct([v FOR v IN coalesce({array_expr}, []) IF v <> '']))"
    )


def truncated_decimal_mean(expr: str) -> str:
    scaled_mean = f"sum({expr})::HUGEINT * 1000000 // nullif(count({expr}), 0)"
    return f"(({scaled_mean})::DECIMAL(30, 0) * 0.000001)::DECIMAL(38, 6)"
