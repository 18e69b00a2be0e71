"""Column names, table names and thresholds shared by all layers of the emissions pipeline."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

SNAPSHOT = "snapshot_date"
DATASET = "emissions"

# The earliest year with plausible data.
FIRST_YEAR = 1750
# A country-year value counts as revised only if it differs between snapshots by more than this.
REVISION_TOLERANCE = 0.0005

# Columns that must have a value in every Silver row.
REQUIRED_COLUMNS = ("country", "year")
# Columns that identify a row's entity and time. Every other column is a measure.
IDENTITY_COLUMNS = (SNAPSHOT, "country", "year", "iso_code", "continent")
# Non-additive measures: each row repeats the country-level value, so they are averaged and never summed.
COUNTRY_WIDE_MEASURES = ("population", "gdp")
FUELS = ("coal", "oil", "gas", "cement")

DIM_COUNTRY = "dim_country"
FACT_EMISSIONS = "fact_emissions"
GLOBAL_BY_YEAR = "agg_global_emissions_by_year"
TOP_EMITTERS = "agg_top_emitters_by_year"
PER_CAPITA = "agg_emissions_per_capita"
GOLD_TABLES = (DIM_COUNTRY, FACT_EMISSIONS, GLOBAL_BY_YEAR, TOP_EMITTERS, PER_CAPITA)


def last_valid_year(current_year: int | None) -> int:
    """Return the latest valid year: ``current_year`` if given, otherwise the current calendar year."""
    return date.today().year if current_year is None else current_year


@dataclass(frozen=True)
class Star:
    """The column names of a star schema with one dimension.

    ``natural_key`` identifies an entity in the source; the dimension stores it as ``id_name`` and adds the surrogate
    key ``key_name``. With ``per_snapshot``, tables have a ``snapshot_date`` and each date is modelled independently.
    """

    natural_key: str
    id_name: str
    key_name: str
    period: str
    measure: str
    attributes: tuple[str, ...] = ()
    optional_attributes: tuple[str, ...] = ()
    population: str = "population"
    per_snapshot: bool = False

    @property
    def scope(self) -> tuple[str, ...]:
        """The grouping columns that scope keys and aggregates."""
        return (SNAPSHOT,) if self.per_snapshot else ()

    @property
    def total(self) -> str:
        """The column name of the summed measure."""
        return f"total_{self.measure}"


EMISSIONS = Star(
    natural_key="iso_code",
    id_name="country_id",
    key_name="country_sk",
    period="year",
    measure="co2",
    attributes=("country",),
    optional_attributes=("continent",),
)
EMISSIONS_BY_SNAPSHOT = replace(EMISSIONS, per_snapshot=True)
