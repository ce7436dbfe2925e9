"""Typed access to fields of a parsed JSON payload.

Payloads are dirty: fields may be absent, explicitly null, numbers, numeric
strings or junk. A payload is parsed once into a VARIANT; each accessor is a
plain Spark expression over it, so everything stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# A decimal number as JSON or a producer writes it; "NaN" or "1.5d" are not numbers.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def as_number(text: Column) -> Column:
    """Numeric text as a double; NULL for anything else."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def _path(name: str) -> str:
    return "$." + name if name.isidentifier() else "$['" + name + "']"


class Payload:
    """Expressions over the variant column ``var`` parsed from text column ``text``.

    Fields that ``read_fields`` has read are taken from its columns instead, so a
    field is looked up and converted once per row, however many rules use it.
    """

    def __init__(self, var: str, text: str = "payload", fields: tuple[str, ...] = ()):
        self.var = var
        self.text = text
        self.fields = fields

    def read_fields(self, df: DataFrame, *names: str) -> tuple[DataFrame, Payload]:
        """Add columns with the text, the kind and the numeric values of the named fields."""
        df = df.withColumns({f"_text_{n}": self.text_of(n) for n in names})
        # Only a field without text needs a second look at the payload.
        df = df.withColumns({f"_kind_{n}": F.when(F.col(f"_text_{n}").isNotNull(), "value").when(self.is_null(n), "null")
                             .when(self.present(n), "value") for n in names})
        df = df.withColumns({f"_number_{n}": as_number(F.col(f"_text_{n}")) for n in names})
        df = df.withColumns({f"_decimal_{n}": F.col(f"_text_{n}").try_cast("decimal(38,18)") for n in names})
        return df, Payload(self.var, self.text, names)

    @property
    def v(self) -> Column:
        return F.col(self.var)

    def is_object(self) -> Column:
        """Parsed, and the whole text is one pair of braces with nothing around it."""
        return self.v.isNotNull() & F.col(self.text).rlike(r"(?s)^\s*\{.*\}\s*$")

    def is_array(self) -> Column:
        return self.v.isNotNull() & F.col(self.text).rlike(r"^\s*\[")

    def raw(self, name: str) -> Column:
        """The field as a variant; SQL NULL when absent."""
        return F.expr(f"variant_get({self.var}, '{_path(name)}')")

    def present(self, name: str) -> Column:
        return (F.col(f"_kind_{name}") if name in self.fields else self.raw(name)).isNotNull()

    def absent(self, name: str) -> Column:
        return ~self.present(name)

    def is_null(self, name: str) -> Column:
        """Present with the JSON value null."""
        if name in self.fields:
            return F.coalesce(F.col(f"_kind_{name}") == "null", F.lit(False))
        return F.coalesce(F.expr(f"is_variant_null(variant_get({self.var}, '{_path(name)}'))"), F.lit(False))

    def text_of(self, name: str) -> Column:
        """The field rendered as text (numbers and strings alike); NULL for null, absent, objects."""
        if name in self.fields:
            return F.col(f"_text_{name}")
        return F.expr(f"try_variant_get({self.var}, '{_path(name)}', 'string')")

    def string(self, name: str) -> Column:
        """The field when it is a JSON string; NULL otherwise."""
        p = _path(name)
        return F.when(F.expr(f"schema_of_variant(variant_get({self.var}, '{p}'))") == "STRING",
                      F.expr(f"try_variant_get({self.var}, '{p}', 'string')"))

    def number(self, name: str) -> Column:
        """The field as a double when it is a number or a numeric string; NULL otherwise."""
        return F.col(f"_number_{name}") if name in self.fields else as_number(self.text_of(name))

    def decimal(self, name: str, precision: int, scale: int) -> Column:
        """The field as a decimal rounded to ``scale``; NULL when non-numeric or out of range."""
        if name in self.fields:
            return F.col(f"_decimal_{name}").try_cast(f"decimal({precision},{scale})")
        return F.expr(
            f"try_cast(try_cast(try_variant_get({self.var}, '{_path(name)}', 'string') as decimal(38,18))"
            f" as decimal({precision},{scale}))"
        )

    def non_numeric(self, name: str) -> Column:
        """Present, not null, and not a number or numeric string."""
        return self.present(name) & ~self.is_null(name) & self.number(name).isNull()

    def null_or_non_numeric(self, name: str) -> Column:
        """Present but null, or present and not numeric."""
        return self.present(name) & self.number(name).isNull()
