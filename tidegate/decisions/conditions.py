"""Compile rule conditions to Spark SQL.

Analysts write conditions in Python's expression syntax, such as ``amount / age > 40 and not vip``.
Conditions are parsed with ``ast``, and only the constructs below are translated. The generated SQL
grows linearly with the size of the rule. Rule text is never executed or passed to Spark verbatim,
so it cannot call functions or read other tables.

Null inputs default to 0, false or the empty string. Nulls then arise only from division by zero or
from using text as a number, so a condition is null if and only if it cannot be evaluated.
"""

import ast
from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal
from typing import NamedTuple

from tidegate.functions.literals import literal

_NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double", "decimal")
_ARITHMETIC = {
    ast.Add: "({0} + {1})",
    ast.Sub: "({0} - {1})",
    ast.Mult: "({0} * {1})",
    ast.Div: "try_divide({0}, {1})",
    # As in Python, the remainder takes the sign of the divisor.
    ast.Mod: "transform(array({1}), _by -> try_mod(try_mod({0}, _by) + _by, _by))[0]",
}
_COMPARISONS = {
    ast.Eq: "=",
    ast.NotEq: "<>",
    ast.Lt: "<",
    ast.LtE: "<=",
    ast.Gt: ">",
    ast.GtE: ">=",
}
# Longer arithmetic chains are folded over an array to avoid a deeply nested expression tree.
_MAX_NESTED_STEPS = 16


class BrokenCondition(ValueError):
    """Raised when a condition is empty, malformed or references an unknown column."""


class _Term(NamedTuple):
    """A typed SQL expression. ``kind`` is ``flag`` (boolean), ``number`` or ``text``."""

    sql: str
    kind: str
    can_fail: bool = False
    is_leaf: bool = False

    def truth(self) -> "_Term":
        falsy_values = {"number": "0D", "text": "''"}
        return (
            self
            if self.kind == "flag"
            else _boolean_term(f"({self.sql} <> {falsy_values[self.kind]})", self)
        )

    def number(self) -> "_Term":
        if self.kind == "text":
            return _Term("double(NULL)", "number", can_fail=True, is_leaf=True)
        sql = f"CAST({self.sql} AS double)" if self.kind == "flag" else self.sql
        return self._replace(sql=sql, kind="number")


def _boolean_term(sql: str, *operands: _Term) -> _Term:
    return _Term(sql, "flag", any(operand.can_fail for operand in operands))


def _bind_terms(
    terms: Sequence[_Term], build_body: Callable[[Sequence[_Term]], _Term]
) -> _Term:
    """Bind terms to variables so ``build_body`` can reuse them without duplicating compound SQL."""
    if all(term.is_leaf for term in terms):
        return build_body(terms)
    bound_terms = [
        term._replace(sql=f"_terms.v{n}", is_leaf=True) for n, term in enumerate(terms)
    ]
    fields_sql = ", ".join(f"{term.sql} AS v{n}" for n, term in enumerate(terms))
    body = build_body(bound_terms)
    return body._replace(
        sql=f"transform(array(struct({fields_sql})), _terms -> {body.sql})[0]"
    )


def _short_circuit(predicates: Sequence[_Term], sql_op: str) -> _Term:
    """Combine predicates with ``AND`` or ``OR``, propagating a null only if it is reached."""
    if not any(predicate.can_fail for predicate in predicates[:-1]):
        return _boolean_term(
            f"({f' {sql_op} '.join(predicate.sql for predicate in predicates)})",
            *predicates,
        )
    middle = len(predicates) // 2
    left, right = (
        _short_circuit(half, sql_op).sql
        for half in (predicates[:middle], predicates[middle:])
    )
    # In SQL's three-valued logic, the right operand can mask a null left one. Index by the left instead.
    branches_sql = f"false, {right}" if sql_op == "AND" else f"{right}, true"
    return _boolean_term(f"get(array({branches_sql}), int({left}))", *predicates)


def _compare(left: _Term, operator: ast.cmpop, right: _Term) -> _Term:
    if type(operator) not in _COMPARISONS:
        raise BrokenCondition("uses an unsupported comparison")
    symbol = _COMPARISONS[type(operator)]
    if left.kind != right.kind:
        if "text" in (left.kind, right.kind) and symbol in ("=", "<>"):
            null_check = f"{left.sql} IS NULL OR {right.sql} IS NULL"
            return _boolean_term(
                f"IF({null_check}, NULL, {symbol == '<>'})", left, right
            )
        left, right = left.number(), right.number()
    return _boolean_term(f"({left.sql} {symbol} {right.sql})", left, right)


def _translate_membership(
    value: _Term, operator: ast.cmpop, items: Sequence[_Term]
) -> _Term:
    """Translate a membership test of any length to a single ``IN``. Text never equals a number."""
    items = [item for item in items if (item.kind == "text") == (value.kind == "text")]
    if value.kind != "text":
        value, items = value.number(), [item.number() for item in items]
    is_negated = isinstance(operator, ast.NotIn)
    if not items:
        return _boolean_term(f"IF({value.sql} IS NULL, NULL, {is_negated})", value)
    items_sql = ", ".join(item.sql for item in items)
    return _boolean_term(
        f"({value.sql} {'NOT IN' if is_negated else 'IN'} ({items_sql}))", value, *items
    )


def _translate_value_bool_op(terms: Sequence[_Term], operator: ast.boolop) -> _Term:
    """Translate an ``and`` or ``or`` that is used as a value, as in ``amount / (age or 1)``."""
    if len({term.kind for term in terms}) > 1:
        terms = [term.number() for term in terms]
    continue_on = "FALSE" if isinstance(operator, ast.Or) else "TRUE"
    when_clauses = (
        f"WHEN {term.truth().sql} IS NOT {continue_on} THEN {term.sql}"
        for term in terms[:-1]
    )
    case_sql = f"(CASE {' '.join(when_clauses)} ELSE {terms[-1].sql} END)"
    return _Term(case_sql, terms[0].kind, any(term.can_fail for term in terms))


def _translate_arithmetic(first: _Term, steps: Sequence[tuple[type, _Term]]) -> _Term:
    """Apply ``(operator, operand)`` steps from left to right."""
    sql = first.sql
    if len(steps) <= _MAX_NESTED_STEPS:
        for operator, operand in steps:
            sql = _ARITHMETIC[operator].format(sql, operand.sql)
    else:
        steps_sql = ", ".join(
            f"struct('{op.__name__}' AS op, {term.sql} AS x)" for op, term in steps
        )
        when_clauses = " ".join(
            f"WHEN '{operator.__name__}' THEN {template.format('_so_far', '_step.x')}"
            for operator, template in _ARITHMETIC.items()
        )
        sql = f"aggregate(array({steps_sql}), {sql}, (_so_far, _step) -> CASE _step.op {when_clauses} END)"
    step_can_fail = (
        operator in (ast.Div, ast.Mod) or operand.can_fail
        for operator, operand in steps
    )
    return _Term(sql, "number", first.can_fail or any(step_can_fail))


class _ConditionTranslator:
    def __init__(self, column_types: Mapping[str, str]) -> None:
        self._columns = column_types

    def test(self, node: ast.expr) -> _Term:
        """Translate the node to a boolean predicate."""
        if isinstance(node, ast.BoolOp):
            sql_op = "OR" if isinstance(node.op, ast.Or) else "AND"
            return _short_circuit(
                [self.test(operand) for operand in node.values], sql_op
            )
        return self.term(node).truth()

    def term(self, node: ast.expr) -> _Term:
        """Translate the node to a value expression."""
        match node:
            case ast.Constant(bool() as flag):
                return _Term(literal(flag), "flag", is_leaf=True)
            case ast.Constant(int() | float() as number):
                return _Term(literal(float(Decimal(number))), "number", is_leaf=True)
            case ast.Constant(str() as value):
                return _Term(literal(value), "text", is_leaf=True)
            case ast.Name(name):
                return _Term(*self._column(name), is_leaf=True)
            case ast.UnaryOp(ast.Not(), operand):
                predicate = self.test(operand)
                return _boolean_term(f"(NOT {predicate.sql})", predicate)
            case ast.UnaryOp(ast.UAdd(), operand):
                return self.term(operand).number()
            case ast.UnaryOp(ast.USub(), operand):
                value = self.term(operand).number()
                return value._replace(sql=f"negative({value.sql})")
            case ast.BinOp(_, operator, _) if type(operator) in _ARITHMETIC:
                return self._arithmetic(node)
            case ast.Compare(first, operators, comparators):
                return self._comparisons([first, *comparators], operators)
            case ast.BoolOp(operator, operands):
                return _bind_terms(
                    list(map(self.term, operands)),
                    lambda terms: _translate_value_bool_op(terms, operator),
                )
        raise BrokenCondition(f"uses unsupported syntax: {ast.unparse(node)}")

    def _column(self, name: str) -> tuple[str, str]:
        if name not in self._columns:
            raise BrokenCondition(f"names the unknown column {name}")
        base_type = self._columns[name].partition("(")[0]
        if base_type == "boolean":
            return f"coalesce(`{name}`, false)", "flag"
        if base_type in _NUMERIC_TYPES:
            return f"coalesce(CAST(`{name}` AS double), 0D)", "number"
        return f"coalesce(CAST(`{name}` AS string), '')", "text"

    def _arithmetic(self, node: ast.expr) -> _Term:
        steps = []
        while isinstance(node, ast.BinOp) and type(node.op) in _ARITHMETIC:
            steps.append((type(node.op), self.term(node.right).number()))
            node = node.left
        return _translate_arithmetic(self.term(node).number(), steps[::-1])

    def _comparisons(
        self, operands: list[ast.expr], operators: list[ast.cmpop]
    ) -> _Term:
        """Translate a chained comparison such as ``0 < a <= b``. The last operator may be ``in``."""
        items = None
        if isinstance(operators[-1], ast.In | ast.NotIn):
            *operands, container = operands
            if (
                not isinstance(container, ast.Tuple | ast.List | ast.Set)
                or not container.elts
            ):
                raise BrokenCondition("needs a list of values after 'in'")
            items = list(map(self.term, container.elts))

        def build_chain(terms: Sequence[_Term]) -> _Term:
            predicates = list(map(_compare, terms, operators, terms[1:]))
            if items:
                predicates.append(
                    _translate_membership(terms[-1], operators[-1], items)
                )
            return (
                _short_circuit(predicates, "AND")
                if len(predicates) > 1
                else predicates[0]
            )

        terms = list(map(self.term, operands))
        return (
            _bind_terms(terms, build_chain)
            if len(operators) > 1
            else build_chain(terms)
        )


def compile_condition(expression: str | None, column_types: Mapping[str, str]) -> str:
    """Compile a condition to SQL, given a mapping of column names to Spark types.

    Raises ``BrokenCondition`` if the condition is invalid. Size alone never makes it invalid,
    since skipping the rule could let a risky withdrawal pass. A condition that is nested too deeply
    to parse raises ``RecursionError`` instead.
    """
    if not expression or not expression.strip():
        raise BrokenCondition("is empty")
    try:
        tree = ast.parse(expression.strip(), mode="eval").body
    except (SyntaxError, MemoryError) as error:
        if isinstance(error, MemoryError) or error.msg == "too many nested parentheses":
            raise RecursionError("the condition is nested too deeply") from error
        raise BrokenCondition(f"is malformed: {error.msg}") from error
    return _ConditionTranslator(column_types).test(tree).sql
