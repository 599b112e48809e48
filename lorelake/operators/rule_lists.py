"""Declarative data quality rules for arbitrary tables.

Every rule kind reduces to counting, per subject, the rows that meet a few conditions, either in the
subject's own table or in a lookup table. All rules on one subject therefore share one table scan and one
aggregation. Partial aggregation runs before the shuffle, so a heavily skewed subject costs nothing extra.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_if, least, lit, struct

from lorelake.errors import GateError, require
from lorelake.operators.frames import union_all
from lorelake.operators.joins import lookup_join
from lorelake.operators.rules import broken_rules
from lorelake.storage.catalog import quoted
from lorelake.storage.scratch import materialize

# Maps each rule kind to its (required, optional) settings.
RULE_KINDS = {
    "unique": ((), ()),
    "shape": (("pattern",), ("column",)),
    "allowed": (("values",), ("column",)),
    "references": (("other_table",), ("other_subject",)),
    "forbidden": (("other_table",), ("other_subject",)),
    "required_set": (("column", "values"), ("other_table", "other_subject")),
    "condition": (("holds",), ()),
}


@dataclass(frozen=True)
class Rule:
    """A constraint on each value in the ``subject`` column of ``table``. By ``kind``:

    * unique: the value appears in only one row.
    * shape, allowed: it fully matches ``pattern``, or is one of ``values``. If ``column`` is set, the check
      applies to that column's non-null values in the subject's rows instead.
    * references, forbidden: it must, or must not, exist in ``other_table`` (in ``other_subject``, if set).
    * required_set: its rows, or its matching rows in ``other_table``, contain all ``values`` in ``column``.
    * condition: the SQL expression ``holds`` is true for each of its rows.

    The SQL expression ``where`` filters the rows that the rule applies to. The ``scope`` columns form a composite
    key with the subject, e.g. to distinguish the same id in two workspaces; a lookup table must have them too.
    """

    name: str
    kind: str
    table: str
    subject: str
    scope: Sequence[str] = ()
    where: str = "true"
    column: str | None = None
    pattern: str | None = None
    values: Sequence | None = None
    holds: str | None = None
    other_table: str | None = None
    other_subject: str | None = None

    @classmethod
    def of(cls, config: Mapping) -> "Rule":
        """Build a rule from a mapping such as parsed JSON, rejecting missing or unsupported settings."""
        require(
            config.get("kind") in RULE_KINDS,
            f"the rule {config.get('name')} has the unknown kind {config.get('kind')}",
        )
        required, optional = RULE_KINDS[config["kind"]]
        common = [field.name for field in fields(cls) if field.default is not None]
        missing = [
            name
            for name in ("name", "table", "subject", *required)
            if config.get(name) is None
        ]
        unknown = sorted(config.keys() - {*common, *required, *optional})
        non_lists = [
            name
            for name in ("scope", "values")
            if not isinstance(config.get(name, []), list | tuple)
        ]
        for problem, names in (
            ("lacks", missing),
            ("can't have", unknown),
            ("needs a list as", non_lists),
        ):
            require(
                not names, f"the rule {config.get('name')} {problem} {', '.join(names)}"
            )
        return cls(**config)


class _Check(NamedTuple):
    """Conditions to count in a subject's ``own`` and ``other`` table, and a violation predicate over the counts."""

    own: list[Column]
    other: list[Column]
    broken: Callable[..., Column]


def rule_violations(
    tables: Mapping[str, DataFrame], rule_configs: Iterable[Mapping]
) -> DataFrame:
    """Return one row per scope, ``rule_name`` and violating ``subject``, with that subject's ``row_count``.

    Subjects are compared exactly, as strings; nulls are skipped and match nothing. Rules are independent and may
    share a name. Raises :class:`GateError` before reading any table if any rule is invalid.
    """
    rules = list(map(Rule.of, rule_configs))
    rules_by_subject = defaultdict(list)
    require(bool(rules), "the rule list is empty")
    for rule in rules:
        _validate_rule(rule, tables)
        rules_by_subject[rule.table, rule.subject, tuple(rule.scope)].append(rule)
    violations = union_all(
        _find_subject_violations(tables, group) for group in rules_by_subject.values()
    )
    scopes = dict.fromkeys(name for rule in rules for name in rule.scope)
    return violations.groupBy(*map(quoted, scopes), "rule_name", "subject").agg(
        F.max("row_count").alias("row_count")
    )


def get_referenced_tables(rule_configs: Iterable[Mapping]) -> set[str]:
    """Return the names of the tables that the rules validate or use as lookups."""
    return {
        rule.get(setting)
        for rule in rule_configs
        for setting in ("table", "other_table")
    } - {None}


def _find_subject_violations(
    tables: Mapping[str, DataFrame], rules: list[Rule]
) -> DataFrame:
    """Return the violations of rules that share a table, subject and scope."""
    first_rule = rules[0]
    conditions = defaultdict(dict)
    violation_exprs = {}
    key = [*map(quoted, first_rule.scope), "subject"]
    for rule_index, (rule, check) in enumerate(zip(rules, map(_compile_check, rules))):
        sources = [None] * len(check.own) + [
            (rule.other_table, rule.other_subject or rule.subject)
        ] * len(check.other)
        count_columns = [
            f"_count_{rule_index}_{index}" for index in range(len(sources))
        ]
        for source, name, condition in zip(
            sources, count_columns, check.own + check.other
        ):
            conditions[source][name] = condition
        violation_exprs[str(rule_index)] = check.broken(*map(col, count_columns))

    def select_flags(table: str, subject: str, exprs: dict[str, Column]) -> DataFrame:
        exprs = {"subject": col(quoted(subject)).cast("string"), **exprs}
        df = tables[table].select(
            *key[:-1], *(expr.alias(name) for name, expr in exprs.items())
        )
        return df.filter("subject IS NOT NULL")

    own_conditions = conditions.pop(None)
    df = select_flags(
        first_rule.table, first_rule.subject, {"row_count": lit(True), **own_conditions}
    )
    if all(rule.kind in ("shape", "allowed", "condition") for rule in rules):
        # These are row-level rules, so only subjects with a failing row need to be counted.
        failed_keys = (
            df.filter(" OR ".join(own_conditions))
            .select(struct(*key).alias("_key"))
            .distinct()
        )
        df = lookup_join(
            df.withColumn("_key", struct(*key)),
            materialize(failed_keys),
            "_key",
            "semi",
        ).drop("_key")
    df = union_all(
        [df, *(select_flags(*source, exprs) for source, exprs in conditions.items())]
    )
    counts = df.groupBy(*key).agg(
        *(count_if(name).alias(name) for name in df.columns[len(key) :])
    )
    name = array(*(lit(rule.name) for rule in rules))[col("rule_name").cast("int")]
    return broken_rules(counts, [*key, "row_count"], violation_exprs).withColumn(
        "rule_name", name
    )


def _compile_check(rule: Rule) -> _Check:
    row_filter = F.expr(rule.where)
    value = col(quoted(rule.column or rule.subject))
    match rule.kind:
        case "unique":
            return _Check([row_filter], [], lambda count: count > 1)
        case "references":
            return _Check(
                [row_filter],
                [lit(True)],
                lambda count, matches: (count > 0) & (matches == 0),
            )
        case "forbidden":
            return _Check(
                [row_filter],
                [lit(True)],
                lambda count, matches: (count > 0) & (matches > 0),
            )
        case "required_set":
            predicates = [value == required_value for required_value in rule.values]
            own, other = ([], predicates) if rule.other_table else (predicates, [])
            return _Check(
                [row_filter, *own],
                other,
                lambda count, *matches: (count > 0)
                & (least(count, count, *matches) == 0),
            )
        case "shape":
            is_invalid = ~value.cast("string").rlike(rf"\A(?:{rule.pattern})\z")
        case "allowed":
            is_invalid = value.isNotNull() & ~value.isin(list(rule.values))
        case _:
            is_invalid = ~coalesce(F.expr(rule.holds), lit(False))
    return _Check(
        [row_filter & is_invalid], [], lambda invalid_count: invalid_count > 0
    )


def _validate_rule(rule: Rule, tables: Mapping[str, DataFrame]) -> None:
    """Validate a rule, using Spark's analyzer to catch unknown columns and malformed expressions."""
    for table in filter(None, (rule.table, rule.other_table)):
        require(
            table in tables, f"the rule {rule.name} names the unknown table {table}"
        )
    try:
        check = _compile_check(rule)
        sides = (
            (rule.table, rule.subject, check.own),
            (rule.other_table, rule.other_subject, check.other),
        )
        for table, subject, conditions in sides:
            if table:
                key = map(quoted, (*rule.scope, subject or rule.subject))
                tables[table].groupBy(*key).agg(
                    F.count("*"), *map(count_if, conditions)
                )
        if rule.pattern is not None:
            tables[rule.table].sparkSession.sql(
                "SELECT '' RLIKE ?", [rule.pattern]
            ).first()
    except PySparkException as error:
        raise GateError(
            f"the rule {rule.name} is unusable: {str(error).strip().splitlines()[0]}"
        ) from error
