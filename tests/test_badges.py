import pytest

from shelfscope.operators import dimensions


def test_badges_are_checked_against_listings(spark):
    badges = dimensions.badge_dimension(spark)
    listings = spark.createDataFrame([(True, None, False, True), (None, None, None, None)],
                                     "a boolean, b boolean, c boolean, d boolean")
    dimensions.check_badges(badges, listings, ["a", "b", "c", "d"])
    with pytest.raises(ValueError, match="lacks the combination"):
        dimensions.check_badges(badges.where("not is_best_seller"), listings, ["a", "b", "c", "d"])
