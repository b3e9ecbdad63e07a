import numpy as np
import pytest

from cadenza.plans import flows
from cadenza.storage import read_source
from oracle import assert_same_rows, duck_rows


@pytest.mark.parametrize("items", [1000, 3])
def test_artist_links_match_sql(spark, source_dir, items, monkeypatch):
    monkeypatch.setattr(flows, "ITEMS", items)
    assert_same_rows(flows.artist_links(flows.artist_plays(read_source(spark, source_dir, "play_log"))), source_dir, flows.ARTIST_LINKS_SQL)


def test_ranks_solve_the_equations(spark, source_dir):
    found = flows.artist_rank_job(spark, source_dir).toPandas()
    place = {artist: i for i, artist in enumerate(found["artist"])}
    links = np.zeros((len(place), len(place)))
    for source, target, n in duck_rows(source_dir, flows.ARTIST_LINKS_SQL)[1]:
        links[place[target], place[source]] = n
    assert (found["links_in"] == links.sum(axis=1)).all()
    leaving = links.sum(axis=0)
    shares = np.where(leaving > 0, links / np.maximum(leaving, 1), 1 / len(place))
    exact = np.linalg.solve(np.eye(len(place)) - 0.85 * shares, np.full(len(place), 0.15 / len(place)))
    assert np.allclose(found["rank"], exact, rtol=1e-3) and np.isclose(found["rank"].sum(), 1)
