"""How often recommended songs are played later, beside the plain list of most played songs."""

from collections import Counter, defaultdict

import pandas as pd


def later_hits(path, recommended, until_ms, length=10):
    """``(hits of the recommendations, hits of the most played new songs, known songs by listener)``."""
    log = pd.read_parquet(f"{path}/play_log.parquet")
    songs = pd.read_parquet(f"{path}/song_catalog.parquet").groupby(["title", "artist_name", "duration"]).song_id.min().reset_index()
    log = log[(log.page == "NextSong") & log.userId.str.fullmatch("[0-9]+")]
    plays = log.merge(songs, left_on=["song", "artist", "length"], right_on=["title", "artist_name", "duration"])
    known, later, counts = defaultdict(set), defaultdict(set), Counter()
    for user, song, ts in zip(plays.userId.astype(int), plays.song_id, plays.ts):
        (known if ts < until_ms else later)[user].add(song)
        counts[song] += ts < until_ms
    chart = sorted((s for s, n in counts.items() if n), key=lambda s: (-counts[s], s))
    plain = 0
    for user, heard in known.items():
        new = [s for s in chart[: len(heard) + length] if s not in heard][:length]
        plain += len(later[user].intersection(new))
    return sum(song in later[user] for user, song in recommended), plain, known, set(chart)
