"""The field catalog: the dictionary of survey fields.

It is a fixed, small table (one row per field), so it is read once to the driver and
used to build column expressions: level lists, plausible ranges, CSV header names and
column roles.  Nothing row-sized ever goes through the driver this way.
"""

from __future__ import annotations

from dataclasses import dataclass, field as dc_field

from pyspark.sql import DataFrame

ROLE_ID = "id"
ROLE_META = "meta"
ROLE_LABEL = "label"
ROLE_NUMERIC = "numeric"
ROLE_CATEGORICAL = "categorical"

# Refuse to treat a table this large as a dictionary.
_MAX_CATALOG_ROWS = 10_000


@dataclass(frozen=True)
class Field:
    name: str
    csv_header: str
    position: int
    role: str
    value_type: str
    levels: tuple[str, ...] = ()
    min_value: float | None = None
    max_value: float | None = None
    positive_level: str | None = None


@dataclass(frozen=True)
class Catalog:
    fields: tuple[Field, ...] = dc_field(default_factory=tuple)

    def by_role(self, *roles: str) -> list[Field]:
        return sorted((f for f in self.fields if f.role in roles), key=lambda f: f.position)

    @property
    def label(self) -> Field:
        return self.by_role(ROLE_LABEL)[0]

    @property
    def numeric(self) -> list[Field]:
        return self.by_role(ROLE_NUMERIC)

    @property
    def categorical(self) -> list[Field]:
        return self.by_role(ROLE_CATEGORICAL)

    @property
    def id_field(self) -> Field:
        return self.by_role(ROLE_ID)[0]

    def get(self, name: str) -> Field:
        for f in self.fields:
            if f.name == name:
                return f
        raise KeyError(name)

    def ordered(self) -> list[Field]:
        return sorted(self.fields, key=lambda f: f.position)

    def negative_level(self) -> str:
        lab = self.label
        others = [lv for lv in lab.levels if lv != lab.positive_level]
        return others[0]

    def encoded_names(self) -> list[str]:
        """Names of the encoded features: numerics first, then ``<field>_<level>``
        for each categorical field in position order and each level in catalog order."""
        names = [f.name for f in self.numeric]
        for f in self.categorical:
            names.extend(f"{f.name}_{lv}" for lv in f.levels)
        return names


def load_catalog(df: DataFrame) -> Catalog:
    rows = df.limit(_MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > _MAX_CATALOG_ROWS:
        raise ValueError("field catalog is too large to be a dictionary")
    fields = []
    for r in rows:
        fields.append(
            Field(
                name=r["field_name"],
                csv_header=r["csv_header"],
                position=int(r["position"]),
                role=r["role"],
                value_type=r["value_type"],
                levels=tuple(r["levels"] or ()),
                min_value=r["min_value"],
                max_value=r["max_value"],
                positive_level=r["positive_level"],
            )
        )
    return Catalog(tuple(sorted(fields, key=lambda f: f.position)))
