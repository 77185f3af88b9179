"""Housing cleaning against brute-force Python on rows written here (made up for the test)."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

from tessera.housing import cleaning as H

COLS = "UniqueID long, ParcelID string, PropertyAddress string, SaleDate timestamp_ntz, SalePrice decimal(12,2), " \
       "LegalReference string, SoldAsVacant string, OwnerAddress string, TaxDistrict string"
D1 = dt.datetime(2015, 4, 9, 0, 0)
D2 = dt.datetime(2016, 1, 1, 0, 0)
ROWS = [
    (1, "P1", "1 OAK ST, NASHVILLE", D1, Decimal(100), "L1", "Y", "1 OAK ST, NASHVILLE, TN", "A"),
    (2, "P1", None, D1, Decimal(100), "L1", "N", "1 OAK ST, NASHVILLE, TN", "A"),
    (3, "P1", "1 OAK ST, NASHVILLE", D1, Decimal(100), "L1", "Yes", "1 OAK ST, NASHVILLE, TN", "A"),
    (3, "P1", "1 OAK ST, NASHVILLE", D1, Decimal(100), "L1", "Yes", "1 OAK ST, NASHVILLE, TN", "A"),
    (4, "P2", "NO COMMA", D2, Decimal(200), "L2", "No", None, "B"),
    (5, None, None, D2, Decimal(300), "L3", None, "X, Y", "C"),
    (6, None, None, D2, Decimal(300), "L3", None, "X, Y", "C"),
]


def _brute_duplicates(rows):
    def key(r):
        return (r[1], r[2], r[4], r[3], r[5])

    groups = {}
    for r in rows:
        groups.setdefault(key(r), []).append(r)
    out = []
    for rs in groups.values():
        rs = sorted(rs, key=lambda r: (r[0], tuple(str(x) for x in r)))
        out.extend(rs[1:])
    return Counter(tuple(map(str, r)) for r in out)


def test_find_duplicates_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, COLS)
    got = Counter(tuple(map(str, r)) for r in H.find_duplicates(df).collect())
    exp = _brute_duplicates([tuple(r) for r in df.collect()])
    assert got == exp and sum(got.values()) == 3


def test_clean_housing_steps(spark):
    df = spark.createDataFrame(ROWS, COLS)
    filled = {r.UniqueID: r.PropertyAddress for r in H.fill_from_peers(df).collect()}
    assert filled[2] == "1 OAK ST, NASHVILLE" and filled[5] is None
    out = {r.UniqueID: r for r in H.clean_housing(df).collect()}
    # Filling runs first, so 2 and 3 repeat 1; 6 repeats 5 (NULL parcel and address group together).
    assert set(out) == {1, 4, 5}
    assert out[1].PropertySplitAddress == "1 OAK ST" and out[1].PropertySplitCity == " NASHVILLE"
    assert out[1].SoldAsVacant == "Yes" and out[4].SoldAsVacant == "No"
    assert out[4].PropertySplitCity is None and out[4].OwnerSplitState is None
    assert (out[1].OwnerSplitAddress, out[1].OwnerSplitCity, out[1].OwnerSplitState) == ("1 OAK ST", " NASHVILLE", " TN")
    assert out[1].SaleDateConverted == D1.date()
    assert "PropertyAddress" not in H.clean_housing(df).columns


def test_value_counts_null_group_counts_zero(spark):
    df = spark.createDataFrame(ROWS, COLS)
    counts = {r.SoldAsVacant: r["count"] for r in H.value_counts(df, "SoldAsVacant").collect()}
    assert counts == {"Y": 1, "N": 1, "Yes": 2, "No": 1, None: 0}
