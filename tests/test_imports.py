"""Import runs: status groups (both spellings), start time with an offset, paging, stats,
latest run, and the empty log."""

from __future__ import annotations

from datetime import datetime

import pytest

from railyard.operators import imports as I
from railyard.sources import schemas as S


@pytest.fixture(scope="module")
def runs(spark):
    rows = [
        (1, datetime(2026, 2, 28, 23, 30, 0), 100, "succès", None),
        (2, datetime(2026, 3, 1, 0, 0, 0), 50, "echec", "trace"),
        (3, datetime(2026, 3, 2, 8, 0, 0, 250000), 10, "échec", "trace"),
        (4, datetime(2026, 3, 2, 8, 0, 0, 250000), -1, "ECHEC", None),
        (5, datetime(2026, 3, 3, 9, 0, 0), 70, "succes", None),
        (6, datetime(2026, 3, 4, 9, 0, 0), 5, " partiel", None),
        (7, datetime(2026, 3, 5, 9, 0, 0), 0, "ok", None),
    ]
    return spark.createDataFrame(rows, S.HISTORIQUE_IMPORT)


def test_failure_group_since_offset(runs):
    rows = I.import_history(runs, statut=" Echec ", since="2026-03-01T01:00:00+01:00", page=1, limit=100).collect()
    assert [r.id_import for r in rows] == [4, 3, 2]  # newest first, id descending on a tie
    assert rows[0].date_import_iso == "2026-03-02T08:00:00.250000Z"
    assert rows[2].date_import_iso == "2026-03-01T00:00:00Z"
    assert {r.total for r in rows} == {3}


def test_paging_and_bad_status(runs):
    page = I.import_history(runs, statut="succès", page=2, limit=1).collect()
    assert [(r.id_import, r.total) for r in page] == [(1, 2)]
    with pytest.raises(ValueError):
        I.import_history(runs, statut="invalide")
    with pytest.raises(ValueError):
        I.import_history(runs, limit=0)


def test_stats_and_latest(spark, runs):
    s = I.import_stats(runs).first()
    assert (s.total_imports, s.imports_reussis, s.imports_echoues, s.imports_partiels) == (7, 2, 3, 0)
    assert s.taux_reussite == 0.286 and s.lignes_importees_total == 234
    latest = I.latest_import(runs).first()
    assert (latest.date_import_iso, latest.statut, latest.nb_lignes_importees) == ("2026-03-05T09:00:00Z", "ok", 0)
    empty = spark.createDataFrame([], S.HISTORIQUE_IMPORT)
    assert tuple(I.import_stats(empty).first()) == (0, 0, 0, 0, 0.0, 0)
    assert tuple(I.latest_import(empty).first()) == (None, None, 0)
