"""Music-store business questions over a normalised store schema.

Tables (DataFrames) the queries expect:

* ``customer``: customer_id, customer_name, email, country
* ``invoice``: invoice_id, customer_id, total, billing_country, billing_city
* ``invoice_line``: invoice_id, track_id, unit_price, quantity
* ``track``: track_id, name, album_id, genre_id, milliseconds
* ``album``: album_id, artist_id; ``artist``: artist_id, name; ``genre``: genre_id, name
* ``employee``: employee_id, first_name, last_name, title, levels

"Purchases" count invoice lines, not quantities. Line-level questions join lines to
tracks (and through albums to artists) before aggregating; joins are planned by Spark,
which broadcasts the small lookups by measured size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.quality import cascade_delete
from tessera.operators.relational import top_k, top_per_group


@dataclass
class MusicStore:
    customer: DataFrame
    invoice: DataFrame
    invoice_line: DataFrame
    track: DataFrame
    album: DataFrame
    artist: DataFrame
    genre: DataFrame
    employee: DataFrame | None = None


def _tracks_with_names(t: MusicStore) -> DataFrame:
    """Tracks with their genre and artist names."""
    artist = t.album.join(t.artist.select("artist_id", F.col("name").alias("artist_name")), "artist_id", "left")
    return (t.track.join(t.genre.select("genre_id", F.col("name").alias("genre")), "genre_id", "left")
            .join(artist.select("album_id", "artist_name"), "album_id", "left"))


def _lines_with_customers(t: MusicStore) -> DataFrame:
    inv = t.invoice.select("invoice_id", "customer_id", "total")
    return t.invoice_line.join(inv, "invoice_id").join(
        t.customer.select("customer_id", "customer_name", "email", "country"), "customer_id", "left")


def senior_employee(t: MusicStore) -> DataFrame:
    """The employee with the highest level, compared as text; ties go to the smallest id."""
    assert t.employee is not None
    return top_k(t.employee, [F.col("levels").desc_nulls_last(), F.col("employee_id").asc()], 1)


def invoices_by_country(t: MusicStore) -> DataFrame:
    return (t.invoice.groupBy("billing_country").agg(F.count(F.lit(1)).cast("long").alias("invoices"))
            .orderBy(F.col("billing_country").desc_nulls_last()))


def top_invoices(t: MusicStore, k: int = 3) -> DataFrame:
    return top_k(t.invoice.select("invoice_id", "customer_id", "total"),
                 [F.col("total").desc_nulls_last(), F.col("invoice_id").asc()], k)


def best_city(t: MusicStore) -> DataFrame:
    """The billing city with the largest sum of invoice totals; ties to the city name."""
    g = t.invoice.groupBy("billing_city").agg(F.sum("total").alias("invoice_total"))
    return top_k(g, [F.col("invoice_total").desc_nulls_last(), F.col("billing_city").asc_nulls_last()], 1)


def _spend_per_customer(t: MusicStore) -> DataFrame:
    g = t.invoice.groupBy("customer_id").agg(F.sum("total").alias("total_spent"))
    return g.join(t.customer.select("customer_id", "customer_name"), "customer_id", "left")


def best_customer(t: MusicStore) -> DataFrame:
    return top_k(_spend_per_customer(t).select("customer_id", "customer_name", "total_spent"),
                 [F.col("total_spent").desc_nulls_last(), F.col("customer_id").asc()], 1)


def genre_listeners(t: MusicStore, genre: str = "ECONOMY") -> DataFrame:
    """Customers who bought a track of the genre: a chain of semi joins, then distinct."""
    gids = t.genre.where(F.col("name") == genre).select("genre_id")
    tracks = t.track.join(gids, "genre_id", "left_semi").select("track_id")
    invoices = t.invoice_line.join(tracks, "track_id", "left_semi").select("invoice_id")
    customers = t.invoice.join(invoices, "invoice_id", "left_semi").select("customer_id")
    return (t.customer.join(customers, "customer_id", "left_semi").select("email", "customer_name")
            .distinct().orderBy("email", "customer_name"))


def top_genre_artists(t: MusicStore, genre: str = "ECONOMY", k: int = 10) -> DataFrame:
    tracks = _tracks_with_names(t).where(F.col("genre") == genre)
    g = tracks.groupBy("artist_name").agg(F.count(F.lit(1)).cast("long").alias("track_count"))
    return top_k(g, [F.col("track_count").desc(), F.col("artist_name").asc_nulls_last()], k)


def long_tracks(t: MusicStore) -> DataFrame:
    """Tracks longer than the mean track; the mean is a scalar subquery, not a join."""
    mean = t.track.agg(F.avg("milliseconds")).scalar()
    return (t.track.where(F.col("milliseconds") > mean).select("track_id", "name", "milliseconds")
            .orderBy(F.col("milliseconds").desc(), "track_id"))


def customer_artist_spend(t: MusicStore) -> DataFrame:
    lines = _lines_with_customers(t).join(_tracks_with_names(t).select("track_id", "artist_name"), "track_id")
    return (lines.groupBy("customer_id", "customer_name", "artist_name")
            .agg(F.sum(F.col("unit_price") * F.col("quantity")).cast("double").alias("amount_spent"))
            .select("customer_id", "customer_name", "artist_name", "amount_spent"))


def top_genre_by_country(t: MusicStore, ties: bool = False) -> DataFrame:
    lines = _lines_with_customers(t).join(_tracks_with_names(t).select("track_id", "genre"), "track_id")
    g = lines.groupBy("country", "genre").agg(F.count(F.lit(1)).cast("long").alias("purchases"))
    order = [F.col("purchases").desc()] if ties else [F.col("purchases").desc(), F.col("genre").asc_nulls_last()]
    return top_per_group(g, ["country"], order, ties).select("country", "genre", "purchases")


def top_customer_by_country(t: MusicStore, ties: bool = False) -> DataFrame:
    g = t.invoice.groupBy("billing_country", "customer_id").agg(F.sum("total").alias("total_spent"))
    g = g.join(t.customer.select("customer_id", "customer_name"), "customer_id", "left")
    order = [F.col("total_spent").desc_nulls_last()]
    if not ties:
        order.append(F.col("customer_id").asc())
    return top_per_group(g, ["billing_country"], order, ties).select(
        "billing_country", "customer_id", "customer_name", "total_spent")


def popular_artists(t: MusicStore) -> DataFrame:
    lines = t.invoice_line.join(_tracks_with_names(t).select("track_id", "artist_name"), "track_id")
    return (lines.groupBy("artist_name").agg(F.count(F.lit(1)).cast("long").alias("purchases"))
            .orderBy(F.col("purchases").desc(), F.col("artist_name").asc_nulls_last()))


def popular_songs(t: MusicStore) -> DataFrame:
    lines = t.invoice_line.join(t.track.select("track_id", F.col("name").alias("track_name")), "track_id")
    return (lines.groupBy("track_name").agg(F.count(F.lit(1)).cast("long").alias("purchases"))
            .orderBy(F.col("purchases").desc(), F.col("track_name").asc_nulls_last()))


def genre_spend(t: MusicStore) -> DataFrame:
    """Per genre, '$' and the invoice totals summed once per line of the genre, rounded half-even."""
    lines = (t.invoice_line.join(t.invoice.select("invoice_id", "total"), "invoice_id")
             .join(_tracks_with_names(t).select("track_id", "genre"), "track_id"))
    g = lines.groupBy("genre").agg(F.sum("total").alias("s"))
    return g.select("genre", F.concat(F.lit("$"), F.bround("s", 0).cast("long").cast("string")).alias("total_spent"))


def purchases_by_country(t: MusicStore) -> DataFrame:
    lines = _lines_with_customers(t)
    return (lines.groupBy("country").agg(F.count(F.lit(1)).cast("long").alias("purchases"))
            .orderBy(F.col("purchases").desc(), F.col("country").asc_nulls_last()))


def purge_customers(
    customer: DataFrame, customer_key: str,
    invoice: DataFrame, invoice_key: str, invoice_customer: str,
    invoice_line: DataFrame, line_invoice: str, line_key: str,
    purge: DataFrame, purge_key: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the chosen customers, their invoices and those invoices' lines (a cascade).

    Lines of invoices that do not exist are kept, as a database cascade would keep them.
    """
    kept_customer, kept_invoice, kept_line = cascade_delete(
        customer, customer_key,
        [(invoice, invoice_customer, invoice_key), (invoice_line, line_invoice, line_key)],
        purge, purge_key,
    )
    return kept_customer, kept_invoice, kept_line


def publish_purge(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write the purged tables side by side under one folder, then read them back.

    All three are written before any is returned, so readers of the folder see one
    consistent purge.
    """
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark = next(iter(tables.values())).sparkSession
    return {name: spark.read.parquet(f"{folder}/{name}") for name in tables}
