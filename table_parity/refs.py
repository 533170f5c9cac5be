"""Three-part table names."""

from typing import NamedTuple

from table_parity.errors import InvalidTablePathError


class TableRef(NamedTuple):
    """The fully qualified name that identifies a table in the profile store."""

    database: str
    schema: str
    name: str

    @classmethod
    def parse(cls, path: str | None) -> "TableRef":
        """Parse ``database.schema.table`` and convert it to uppercase. Anything after a third dot is ignored."""
        parts = (path or "").upper().split(".")[:3]
        if len(parts) < 3 or not all(parts):
            raise InvalidTablePathError(
                f"A table path needs the form database.schema.table, which {path!r} lacks"
            )
        return cls(*parts)

    @property
    def path(self) -> str:
        return ".".join(self)
