"""Exceptions that fail a job. Each identifies the affected tables or columns."""

from collections.abc import Mapping, Sequence


class CartlakeError(Exception):
    """Base class for all errors explicitly raised by this library."""


class EmptyTableError(CartlakeError):
    """Required tables are missing or empty."""

    def __init__(self, tables: Sequence[str]):
        super().__init__(f"missing or empty: {', '.join(tables)}")
        self.tables = list(tables)


class SchemaMismatchError(CartlakeError):
    """Column names or types do not match the declared schema."""

    def __init__(self, problems: Sequence[str]):
        super().__init__("; ".join(problems))
        self.problems = list(problems)


class LakeAuditError(CartlakeError):
    """Stored tables are missing, empty or have a schema mismatch. See `findings` for each table."""

    def __init__(self, findings: Mapping[str, str]):
        super().__init__(
            ", ".join(f"{table}: {finding}" for table, finding in findings.items())
        )
        self.findings = dict(findings)


class ExtractError(CartlakeError):
    """A source table could not be copied to the bronze layer."""

    def __init__(self, table: str):
        super().__init__(f"could not extract {table}")
        self.table = table


class LoadError(CartlakeError):
    """Some CSV inputs were not loaded. `outcomes` holds the load status of every table."""

    def __init__(self, not_loaded: Sequence[str], outcomes: Mapping[str, str]):
        super().__init__(f"not loaded: {', '.join(not_loaded)}")
        self.not_loaded = list(not_loaded)
        self.outcomes = dict(outcomes)


class DatabaseWriteError(CartlakeError):
    """A database table's row count does not match the number of rows written."""


class StaleBatchError(CartlakeError):
    """A table has already advanced past the given batch number."""
