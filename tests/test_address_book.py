"""The stored address book: which coordinates are requested, and over which connections."""

from __future__ import annotations

import os
import tempfile

import pytest

from aeroflux.operators.address_book import failed_lookups, update_address_book
from aeroflux.operators.lookup import HttpGeocoder, Retrying

POINTS = "x double, y double"


class Noting:
    """Answers with the coordinate and notes each request in a file; places below zero have no
    address, and the first request for those above 50 fails."""

    def __init__(self, folder: str):
        self.folder, self.tried = folder, set()

    def lookup(self, latitude: float, longitude: float) -> str:
        with open(os.path.join(self.folder, str(os.getpid())), "a") as notes:
            notes.write(f"{latitude},{longitude}\n")
        if latitude < 0:
            raise LookupError
        if latitude > 50 and latitude not in self.tried:
            self.tried.add(latitude)
            raise TimeoutError
        return f"at {latitude} {longitude}"


def requests(folder: str) -> list[str]:
    return sorted(line for name in os.listdir(folder) for line in open(os.path.join(folder, name)).read().split())


def test_each_coordinate_is_requested_once(spark, tmp_path):
    path, first, second = f"{tmp_path}/book", tempfile.mkdtemp(dir=tmp_path), tempfile.mkdtemp(dir=tmp_path)
    rows = [(1.0, 2.0), (1.0, 2.0), (0.0, -0.0), (-0.0, 0.0), (-5.0, 1.0), (60.0, 1.0)]
    reports = spark.createDataFrame(rows, POINTS)
    found = update_address_book(reports, path, lambda: Noting(first), pause_s=0).collect()
    expected = [(-5.0, 1.0, None, 1), (0.0, 0.0, "at 0.0 0.0", 2), (1.0, 2.0, "at 1.0 2.0", 2), (60.0, 1.0, "at 60.0 1.0", 1)]
    assert sorted(map(tuple, found)) == expected
    assert requests(first) == ["-5.0,1.0", "0.0,0.0", "1.0,2.0", "60.0,1.0", "60.0,1.0"]

    more = reports.union(spark.createDataFrame([(3.0, 3.0)], POINTS))
    found = update_address_book(more, path, lambda: Noting(second), pause_s=0).collect()
    assert sorted(map(tuple, found)) == sorted([*expected, (3.0, 3.0, "at 3.0 3.0", 1)])
    assert requests(second) == ["-5.0,1.0", "3.0,3.0"]
    assert sorted((r["lookups"], r["failed"]) for r in failed_lookups(spark, path).collect()) == [(2, 1), (4, 1)]


def test_no_reports_make_an_empty_book(spark, tmp_path):
    assert update_address_book(spark.createDataFrame([], POINTS), f"{tmp_path}/book", lambda: None).collect() == []


class Connection:
    """Stands for a connection to a service that fails its third request."""

    opened: list["Connection"] = []
    paths: list[str] = []

    def __init__(self, address: str, timeout: float):
        self.address, self.closed, self.status = address, False, 200
        Connection.opened.append(self)

    def request(self, method: str, path: str) -> None:
        Connection.paths.append(path)
        if len(Connection.paths) == 3:
            raise ConnectionResetError

    def getresponse(self) -> "Connection":
        return self

    def read(self) -> bytes:
        return "Übersee".encode()

    def close(self) -> None:
        self.closed = True


def test_connections_are_used_again_until_one_fails():
    Connection.opened, Connection.paths = [], []
    geocoder = Retrying(HttpGeocoder("http://service:80/maps/", connect=Connection), pause_s=0)
    assert [geocoder.lookup(i, 0.5) for i in range(5)] == ["Übersee"] * 5
    assert len(Connection.opened) == 2 and len(Connection.paths) == 6
    assert Connection.paths[0] == "/maps/geocode?latitude=0.0&longitude=0.5"
    assert [c.closed for c in Connection.opened] == [True, False]
    geocoder.close()
    assert all(c.closed for c in Connection.opened)


def test_an_error_of_the_service_is_no_address():
    class Refusing(Connection):
        def __init__(self, *args, **options):
            super().__init__(*args, **options)
            self.status = 500

    with pytest.raises(ConnectionError):
        Retrying(HttpGeocoder("https://service", connect=Refusing), attempts=2, pause_s=0).lookup(1, 2)
