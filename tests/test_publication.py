"""Published activity, worked out by hand on rows made up for the test."""

import datetime as dt

from reviewhouse.plans.publication import anonymous_activity_release


def test_small_groups_move_up_until_they_are_large_enough(spark):
    def log(*places, month="03"):
        return "<reviewlog>" + "".join(f"<log><logDate>{month}-05-2021</logDate><location>{p}</location><device>x</device><os>y</os></log>" for p in places) + "</reviewlog>"

    places = {1: ("Ohio", "Ohio"), 2: ("Ohio",), 3: ("Utah",), 4: ("Iowa",), 5: ("Iowa",), 6: ("Mars",), 7: ("Mars",)}
    logs = spark.createDataFrame([(i, log(*p), dt.datetime(2021, 4, 1)) for i, p in places.items()]
                                 + [(7, log("Ohio", month="07"), dt.datetime(2021, 8, 1)), (None, log("Ohio"), None), (9, log("Ohio"), None)],
                                 "id_review bigint, log string, landed_at timestamp_ntz")
    reviews = spark.createDataFrame([(i, i * 10, "t") for i in places] + [(1, 10, "t"), (9, None, "t"), (None, 5, "t")], "id_review bigint, cid bigint, review_str string")
    regions = spark.createDataFrame([("Utah", "", "West", ""), ("Iowa", "", "West", ""), ("Ohio", "", "East", ""), ("Mars", "", "West", ""), ("Mars", "", "East", "")],
                                    "state string, state_code string, region string, division string")
    march = dt.date(2021, 3, 1)
    got = sorted(map(tuple, anonymous_activity_release(reviews, logs, regions, 2).collect()), key=repr)
    assert got == sorted([("location", march, "Ohio", "x", "y", 3, 2), ("location", march, "Iowa", "x", "y", 2, 2), ("location", march, "Mars", "x", "y", 2, 2)], key=repr)
    got = sorted(map(tuple, anonymous_activity_release(reviews, logs, regions, 3).collect()), key=repr)
    assert got == sorted([("region", march, "West", "x", "y", 3, 3), ("all", march, None, "x", "y", 5, 4)], key=repr)
    assert anonymous_activity_release(reviews, logs, regions, 8).count() == 0
