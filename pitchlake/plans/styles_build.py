"""Playing-style job that clusters team-seasons from the marts and publishes the named styles."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pitchlake.functions.columns import upper_case_columns
from pitchlake.models import Models
from pitchlake.plans.warehouse import Warehouse
from pitchlake.styles.model import fit_styles

log = logging.getLogger(__name__)

STYLES_TABLE = "team_styles"


@dataclass(frozen=True)
class PublishedStyles:
    """The published styles table and the number of team-seasons in each cluster."""

    table: DataFrame
    cluster_sizes: dict[int, int]

    @property
    def rows_written(self) -> int:
        return sum(self.cluster_sizes.values())


def publish_styles(models: Models, warehouse: Warehouse) -> PublishedStyles:
    """Cluster the team-seasons, publish them with upper-case column names, and save the model alongside the table."""
    styles, model = fit_styles(models.managed_features)
    table = warehouse.publish(STYLES_TABLE, upper_case_columns(styles))
    model.save(warehouse.spark, f"{warehouse.location}/style_model")
    published = PublishedStyles(
        table, dict(sorted(table.groupBy("CLUSTER").count().collect()))
    )
    log.info(
        "wrote %d rows to %s; cluster sizes %s",
        published.rows_written,
        STYLES_TABLE,
        published.cluster_sizes,
    )
    return published
