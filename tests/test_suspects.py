"""Case files against the three detectors run one by one."""

import os

import pytest

from tripwire.plans import autoencoder, clusters, suspects
from tripwire.plans.inputs import events


@pytest.mark.parametrize("folder_name,threshold", [("sf0.01", 2000), ("odd", 3)])
def test_every_caught_player_has_one_case(spark, folder_name, threshold):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = {r.player_id: r for r in suspects.suspect_case_files(spark, folder, threshold).collect()}
    log = events(spark, folder).toPandas()
    log["minute"] = log["event_timestamp"].dt.floor("min")
    log = log[log["player_id"].notna()]
    rates = log.groupby(["player_id", "item_id", "minute"], dropna=False).size()
    bans = rates[rates > threshold].groupby("player_id").agg(["size", "max"])
    bot = clusters.bot_cluster(spark, folder).first().centroid_id
    groups = clusters.predict_behavior_clusters(spark, folder).where(f"centroid_id = {bot}").toPandas()
    keys = ["item_id", "location_id", "minute"]
    members = log[["player_id", *keys]].drop_duplicates().merge(groups.rename(columns={"minute_window": "minute"})[keys], on=keys)
    members = members.groupby("player_id").size()
    verdicts = autoencoder.player_verdicts(spark, folder).toPandas().set_index("player_id")
    expected = {}
    for player, v in verdicts.iterrows():
        banned, top = bans.loc[player] if player in bans.index else (0, None)
        row = (banned, top, members.get(player, 0), v.anomaly_score, v.verdict)
        caught = sum(map(int, (banned > 0, row[2] > 0, v.verdict == "ANOMALY")))
        if caught:
            expected[player] = (caught, *row)
    assert {p: tuple(r)[1:] for p, r in got.items()} == expected
    assert len(expected) > 3
