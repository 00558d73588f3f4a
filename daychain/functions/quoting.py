"""Quote and escape literals and identifiers for use in SQL expressions."""


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote ``name`` as a column or field identifier, allowing any characters."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def alias_expressions(**expressions: str) -> list[str]:
    """Alias each expression to its keyword argument name."""
    return [
        f"{expression} AS {identifier(name)}"
        for name, expression in expressions.items()
    ]
