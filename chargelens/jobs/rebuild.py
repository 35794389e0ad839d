"""The rebuild job: publish the sources, build the eleven models by layer, then run quality checks.

Every table is fully overwritten, so an interrupted build can be completed by rerunning it.
"""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from chargelens.concurrency import map_concurrently
from chargelens.operators.joins import union_all
from chargelens.plans import staging
from chargelens.plans.models import MODEL_LAYERS, SOURCE_LAYERS, Models, models_in
from chargelens.quality.report import CheckReport, get_failing_records, run_checks
from chargelens.schemas import INPUT_TABLES
from chargelens.sources.inputs import Inputs
from chargelens.storage.tables import Table
from chargelens.storage.warehouse import ANALYTICS, CURATED, LAYERS, STAGING, Warehouse

# Stages run sequentially. Chains within a stage run concurrently, each building its models in order.
_BUILD_ORDER = (
    [[name] for name in models_in(CURATED)],
    [
        ["mart_state_ev_overview", "mart_stations_by_region"],
        ["mart_ev_growth_trends"],
        ["mart_top_cities"],
    ],
)


def rebuild(inputs: Inputs, warehouse: Warehouse, as_of: date) -> CheckReport:
    """Build the warehouse from a folder of input tables. Failed checks do not trigger a rollback."""
    for layer in LAYERS:
        warehouse.create_layer(layer)

    def copy_source(name: str) -> None:
        warehouse.publish_table(SOURCE_LAYERS[name], name, inputs.read(name))

    map_concurrently(warehouse.spark, copy_source, ["dim_states", "ev_registrations"])
    _register_sources(inputs, warehouse, ["stations", "state_population"])
    return build_models(warehouse, as_of)


def build_models(warehouse: Warehouse, as_of: date) -> CheckReport:
    """Build and check all models from the warehouse's source tables."""
    register_staging_views(warehouse)
    models = Models(lambda name: warehouse.read(SOURCE_LAYERS[name], name), as_of)

    def publish_chain(chain: Sequence[str]) -> None:
        for name in chain:
            warehouse.publish_table(
                MODEL_LAYERS[name], name, models[name], as_of=str(as_of)
            )
            models[name] = warehouse.read(MODEL_LAYERS[name], name)

    for stage in _BUILD_ORDER:
        map_concurrently(warehouse.spark, publish_chain, stage)
    return run_checks(models, _check_results_table(warehouse))


def build_model(
    inputs: Inputs, warehouse: Warehouse, name: str, as_of: date
) -> DataFrame:
    """Publish one model directly from the input tables and return the published data."""
    if view := staging.VIEWS.get(name):
        _register_sources(inputs, warehouse, ["dim_states", view.source])
        _publish_view(warehouse, name)
    else:
        model_df = Models(inputs.read, as_of)[name]
        warehouse.publish_table(MODEL_LAYERS[name], name, model_df, as_of=str(as_of))
    return warehouse.read(MODEL_LAYERS[name], name)


def register_staging_views(warehouse: Warehouse) -> None:
    """Register the current source tables in the catalog and define the staging views over them."""
    for name, layer in SOURCE_LAYERS.items():
        warehouse.ensure_table(layer, name, INPUT_TABLES[name])
    for name in staging.VIEWS:
        _publish_view(warehouse, name)


def register_warehouse(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register an existing warehouse in the session catalog and return its tables by name."""
    for name in (*models_in(CURATED), *models_in(ANALYTICS)):
        warehouse.ensure_table(MODEL_LAYERS[name], name)
    register_staging_views(warehouse)
    layers = SOURCE_LAYERS | MODEL_LAYERS
    return {name: warehouse.read(layer, name) for name, layer in layers.items()}


def check_warehouse(warehouse: Warehouse) -> CheckReport:
    """Run the declared quality checks on the published models."""
    return run_checks(register_warehouse(warehouse), _check_results_table(warehouse))


def explain_failures(warehouse: Warehouse, model: str) -> DataFrame:
    """Return the failing rows and keys for a model's checks that failed on their last run."""
    return get_failing_records(
        register_warehouse(warehouse), model, _check_results_table(warehouse).read()
    )


def list_published_models(warehouse: Warehouse) -> DataFrame:
    """List each published model with its layer, materialisation and row count."""
    return union_all(
        warehouse.read(layer, name).agg(
            lit(name).alias("model"),
            lit(layer).alias("layer"),
            lit("view" if layer == STAGING else "table").alias("stored_as"),
            count("*").alias("row_count"),
        )
        for name, layer in MODEL_LAYERS.items()
    )


def _check_results_table(warehouse: Warehouse) -> Table:
    return warehouse.table("quality", "check_results")


def _register_sources(
    inputs: Inputs, warehouse: Warehouse, names: Iterable[str]
) -> None:
    for name in names:
        location = inputs.location(name)
        warehouse.publish_external(
            SOURCE_LAYERS[name], name, location, INPUT_TABLES[name]
        )


def _publish_view(warehouse: Warehouse, name: str) -> None:
    view = staging.VIEWS[name]
    source_table = warehouse.sql_name(SOURCE_LAYERS[view.source], view.source)
    states_table = warehouse.sql_name(CURATED, "dim_states")
    warehouse.publish_view(
        STAGING, name, view.query(warehouse.spark, source_table, states_table)
    )
