"""Congestion hot spots: density clusters of congested report positions.

A grid version of density clustering: congested positions are counted per
small grid cell; cells with more of them than the average are
dense; dense cells touching each other (8-neighbourhood) form one cluster,
found with the distributed connected-components operator, seeded with
the runs of side-by-side dense cells in each grid row.  Sparse cells
are noise, as in DBSCAN.  Every step is a grouped aggregation or an
equi-join on cell keys, so the work grows with the data, not with pairs of
points.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pingworks.operators.graph import connected_components
from pingworks.sources.sinks import materialize, shared_dir

# Cell ids pack (cell_lat, cell_lon) into one bigint; cell_lon stays well inside +-OFFSET.
_LON_OFFSET = 50_000_000
_LAT_FACTOR = 100_000_000


def _cell_id(cell_lat, cell_lon):
    return cell_lat * F.lit(_LAT_FACTOR) + (cell_lon + F.lit(_LON_OFFSET))


def congestion_hotspot_clusters(pings: DataFrame, cell_deg=0.002, least_density=1.0) -> DataFrame:
    """Clusters of dense congested cells: id, cells, congested reports, centre and bounding box.

    A cell is dense when it holds at least ``least_density`` times the mean
    number of congested reports per cell that has any, so more data of the same
    kind gives the same cells.  Positions at exactly (0, 0) are GPS faults and
    are left out.
    """
    pts = pings.where(
        (F.col("congestion") == 1) & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~((F.col("lat") == 0) & (F.col("lon") == 0))
    ).select(
        F.floor(F.col("lat") / F.lit(cell_deg)).alias("cell_lat"),
        F.floor(F.col("lon") / F.lit(cell_deg)).alias("cell_lon"),
        "lat", "lon", "vehicle_id",
    )
    cells = pts.groupBy("cell_lat", "cell_lon").agg(
        F.count(F.lit(1)).alias("pings"),
        F.sum("lat").alias("sum_lat"),
        F.sum("lon").alias("sum_lon"),
        F.min("lat").alias("min_lat"), F.max("lat").alias("max_lat"),
        F.min("lon").alias("min_lon"), F.max("lon").alias("max_lon"),
    ).withColumn("cell_id", _cell_id(F.col("cell_lat"), F.col("cell_lon")))
    # Cells are read several times below; keep them once in the shared checkpoint folder.
    cells = materialize(cells, shared_dir(pings.sparkSession, "hotspot-cells"))
    cells = cells.where(F.col("pings") >= least_density * cells.agg(F.avg("pings")).scalar())
    offsets = F.array(*[F.struct(F.lit(i).alias("di"), F.lit(j).alias("dj"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) if (i, j) > (0, 0) or (i == 0 and j == 1)])
    around = cells.select("cell_id", "cell_lat", "cell_lon", F.explode(offsets).alias("o")).select(
        F.col("cell_id").alias("src"),
        _cell_id(F.col("cell_lat") + F.col("o.di"), F.col("cell_lon") + F.col("o.dj")).alias("dst"),
    )
    edges = around.join(cells.select(F.col("cell_id").alias("dst")), "dst").select("src", "dst")
    # Dense cells side by side in one grid row touch, so each such run's smallest cell seeds its members.
    row_order = Window.partitionBy("cell_lat").orderBy("cell_lon")
    runs = cells.select("cell_id", "cell_lat", (F.col("cell_lon") - F.row_number().over(row_order)).alias("_run"))
    seeds = runs.select(
        F.col("cell_id").alias("node"),
        F.min("cell_id").over(Window.partitionBy("cell_lat", "_run")).alias("label"),
    )
    comp = connected_components(edges, nodes=cells.select(F.col("cell_id").alias("node")), initial=seeds)
    joined = cells.join(comp, cells["cell_id"] == comp["node"])
    return joined.groupBy(F.col("component").alias("cluster_id")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("pings").alias("congested_pings"),
        (F.sum("sum_lat") / F.sum("pings")).alias("centre_lat"),
        (F.sum("sum_lon") / F.sum("pings")).alias("centre_lon"),
        F.min("min_lat").alias("min_lat"), F.max("max_lat").alias("max_lat"),
        F.min("min_lon").alias("min_lon"), F.max("max_lon").alias("max_lon"),
    )
