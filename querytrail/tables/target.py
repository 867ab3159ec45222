"""The fully qualified name of a target table."""

from __future__ import annotations

from dataclasses import dataclass, replace

from querytrail.functions.quoting import quoted_name

SESSION_CATALOG = "spark_catalog"


@dataclass(frozen=True)
class Target:
    """Identifies the table that a job writes to.

    ``location`` is the folder for the schema, used only if the schema has to be created.
    By default the schema is created in the catalog's warehouse directory.
    """

    catalog: str
    schema: str
    table: str
    location: str | None = None

    def __post_init__(self) -> None:
        missing = [
            part for part in ("catalog", "schema", "table") if not getattr(self, part)
        ]
        if missing:
            raise ValueError(f"the target has no {' and no '.join(missing)} name")

    def __str__(self) -> str:
        return f"{self.catalog}.{self.schema}.{self.table}"

    @property
    def schema_sql(self) -> str:
        return f"{quoted_name(self.catalog)}.{quoted_name(self.schema)}"

    @property
    def sql(self) -> str:
        return f"{self.schema_sql}.{quoted_name(self.table)}"

    def check_catalog(self) -> None:
        """Raise unless the target uses the session catalog, the only one that supports changing partition locations."""
        if self.catalog.lower() != SESSION_CATALOG:
            raise ValueError(
                f"tables can only be kept in the catalog {SESSION_CATALOG}, not in {self.catalog}"
            )

    def companion(self, suffix: str) -> Target:
        """Return the target of a related table in the same schema, such as a quarantine table."""
        return replace(self, table=f"{self.table}_{suffix}")
