"""Channels with alike titles, against SQL over the whole tables and a worked case with made-up titles."""

import datetime as dt
import math

from tests.compare import assert_same
from vidtally import schemas
from vidtally.plans import similarity


def test_matches_sql(spark, sf001):
    assert_same(similarity.similar_channels_job(spark, sf001), sf001, similarity.SIMILAR_CHANNELS_SQL)


def test_worked_case(spark):
    """All channels use "hola", which counts for nothing; E has no terms, F only one of its own."""
    titles = [("A", "Gato gato hola"), ("A", "gato"), ("B", "GATO perro hola"), ("C", "perro hola"), ("D", "perro hola"), ("E", "!"), ("E", None), ("F", "hola único")]
    vs = spark.createDataFrame([(c, str(n), dt.date(2025, 1, 1), t, "", 1) for n, (c, t) in enumerate(titles)], schemas.VIDEO_STATICS)
    gato, perro = math.log(5 / 2), math.log(5 / 3)
    b = math.hypot(gato, perro)
    got = {(r.ChannelID, r["rank"]): (r.similar_id, round(r.similarity, 9)) for r in similarity.similar_channels(vs, 2).collect()}
    assert got == {("A", 1): ("B", round(gato / b, 9)), ("B", 1): ("A", round(gato / b, 9)), ("B", 2): ("C", round(perro / b, 9)),
                   ("C", 1): ("D", 1.0), ("C", 2): ("B", round(perro / b, 9)), ("D", 1): ("C", 1.0), ("D", 2): ("B", round(perro / b, 9))}
    assert similarity.similar_channels(vs.limit(0)).count() == 0
