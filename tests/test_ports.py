"""Ports and the voyages between them, compared with a direct search over all pairs of reports."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from voyagemart.operators import ports
from voyagemart.sources import tables
from voyagemart.streaming.voyage_streams import POSITION_SCHEMA

RADIUS = 3440.065


def _miles(a, b):
    (lat, lon), (lat2, lon2) = np.radians(a).T, np.radians(b).T
    h = np.sin((lat2 - lat) / 2) ** 2 + np.cos(lat) * np.cos(lat2) * np.sin((lon2 - lon) / 2) ** 2
    return 2 * RADIUS * np.arcsin(np.sqrt(np.minimum(h, 1)))


def _ports(ids, places, miles=2.0):
    """Smallest linked id of each report, by walking from report to report."""
    port = {}
    for start in np.argsort(ids):
        todo = [start] if ids[start] not in port else []
        while todo:
            k = todo.pop()
            if ids[k] not in port:
                port[ids[k]] = ids[start]
                todo += list(np.nonzero(_miles(places[k][None], places) <= miles)[0])
    return port


def _voyages(rows, port):
    out = {}
    for ship in {r.ship_id for r in rows}:
        track = sorted((r for r in rows if r.ship_id == ship), key=lambda r: (r.reported_at, r.report_id))
        last, number, way = None, 0, 0.0
        for k, r in enumerate(track):
            here = port.get(r.report_id)
            if k:
                a = track[k - 1]
                way += _miles(np.array([[a.latitude, a.longitude]]), np.array([[r.latitude, r.longitude]]))[0]
            if here is not None:
                if last and (port.get(track[k - 1].report_id) != here):
                    number += 1
                    out[ship, number] = (last[1], here, last[0], r.reported_at, pytest.approx(way, abs=1e-6))
                last, way = (r.reported_at, here), 0.0
    return out


@pytest.mark.parametrize("centre", [(0, 180), (89.5, 0), (51.9, 4.1)])
def test_ports_of_scattered_reports(spark, centre):
    """Made-up reports so far apart that many are linked only through others."""
    rng = np.random.default_rng(5)
    lat = np.clip(centre[0] + rng.uniform(-0.3, 0.3, 500), -90, 90)
    lon = (centre[1] + rng.uniform(-0.3, 0.3, 500) / max(np.cos(np.radians(centre[0])), 0.01) + 180) % 360 - 180
    ids = rng.permutation(500)
    rows = [(int(k), float(a), float(b)) for k, a, b in zip(ids, lat, lon, strict=True)]
    found = ports.find_ports(spark.createDataFrame(rows, "report_id bigint, latitude double, longitude double"))
    want = _ports(ids, np.stack([lat, lon], axis=1))
    assert {r["report_id"]: r["port"] for r in found.collect()} == want and len(set(want.values())) > 1


def test_cells_linked_by_inner_reports_only(spark):
    """Two made-up groups 2 miles apart whose closest reports aren't outermost in any direction."""
    mile = 1 / 60.0405
    left = [(0.0, 0.0), (0.6 * mile, -0.05 * mile), (0.3 * mile, -0.02 * mile)]
    right = [(y, x + 2.01 * mile) for y, x in ((0.0, 0.03 * mile), (0.6 * mile, 0.06 * mile), (0.3 * mile, 0.0))]
    places = np.array(left + right)
    rows = [(k, *map(float, p)) for k, p in enumerate(places)]
    found = ports.find_ports(spark.createDataFrame(rows, "report_id bigint, latitude double, longitude double"))
    assert {r["report_id"]: r["port"] for r in found.collect()} == _ports(np.arange(6), places)


def test_a_ship_returns_to_its_port(spark):
    start = dt.datetime(2025, 3, 1)
    track = [None, 7, 7, None, 7, 9, None]
    rows = [("A", k, start + dt.timedelta(hours=k), 0.0, float(k), p) for k, p in enumerate(track)]
    found = ports.voyages_between_ports(spark.createDataFrame(rows, "ship_id string, report_id bigint, reported_at timestamp, latitude double, longitude double, port bigint"))
    got = sorted((r["voyage_no"], r["from_port"], r["to_port"], r["departed_at"].hour, r["arrived_at"].hour, round(r["distance"], 3)) for r in found.collect())
    assert got == [(1, 7, 7, 2, 4, 120.081), (2, 7, 9, 4, 5, 60.04)]
