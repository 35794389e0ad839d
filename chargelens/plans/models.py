"""Model dependencies and warehouse layer assignments."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from chargelens.defaults import AS_OF
from chargelens.plans import facts, marts, staging
from chargelens.sources.inputs import Inputs
from chargelens.storage.scratch import materialize_all
from chargelens.storage.warehouse import ANALYTICS, CURATED, RAW, STAGING

SOURCE_LAYERS = {
    "dim_states": CURATED,
    "ev_registrations": RAW,
    "stations": RAW,
    "state_population": RAW,
}

MODEL_LAYERS = {
    "stg_stations": STAGING,
    "stg_population": STAGING,
    "stg_registrations": STAGING,
    "fct_stations_by_state": CURATED,
    "fct_stations_by_city": CURATED,
    "fct_stations_by_state_year": CURATED,
    "fct_ev_adoption_by_state_year": CURATED,
    "mart_state_ev_overview": ANALYTICS,
    "mart_ev_growth_trends": ANALYTICS,
    "mart_stations_by_region": ANALYTICS,
    "mart_top_cities": ANALYTICS,
}


def models_in(layer: str) -> list[str]:
    return [name for name, model_layer in MODEL_LAYERS.items() if model_layer == layer]


class Models(dict[str, DataFrame]):
    """Registry of sources and models by name, each planned lazily on first access.

    If a materialized DataFrame is assigned to a name, models planned afterwards are built on it.
    """

    def __init__(self, read_source: Callable[[str], DataFrame], as_of: date):
        super().__init__()
        self._read_source = read_source
        self.as_of = as_of

    @classmethod
    def of_folder(
        cls, spark: SparkSession, input_dir: str, as_of: date = AS_OF
    ) -> "Models":
        return cls(Inputs(spark, input_dir).read, as_of)

    def keep(self, names: Sequence[str]) -> None:
        """Materialize the named models concurrently so downstream plans can reuse them."""
        self.update(zip(names, materialize_all(**{name: self[name] for name in names})))

    def __missing__(self, name: str) -> DataFrame:
        return self.setdefault(name, self._plan(name))

    def _plan(self, name: str) -> DataFrame:
        if view := staging.VIEWS.get(name):
            return view.build(self[view.source], self["dim_states"])
        match name:
            case "fct_stations_by_state":
                return facts.stations_by_state(self["stg_stations"], self["dim_states"])
            case "fct_stations_by_city":
                return facts.stations_by_city(self["stg_stations"], self["dim_states"])
            case "fct_stations_by_state_year":
                return facts.stations_by_state_year(
                    self["stg_stations"], self["dim_states"], self.as_of
                )
            case "fct_ev_adoption_by_state_year":
                return facts.ev_adoption_by_state_year(self["stg_registrations"])
            case "mart_state_ev_overview":
                return marts.state_ev_overview(
                    self["fct_stations_by_state"],
                    self["fct_ev_adoption_by_state_year"],
                    self["stg_population"],
                    self["dim_states"],
                )
            case "mart_ev_growth_trends":
                return marts.ev_growth_trends(
                    self["fct_stations_by_state_year"],
                    self["fct_ev_adoption_by_state_year"],
                    self["stg_population"],
                )
            case "mart_stations_by_region":
                return marts.stations_by_region(self["mart_state_ev_overview"])
            case "mart_top_cities":
                return marts.ranked_cities(self["fct_stations_by_city"])
            case _:
                return self._read_source(name)
