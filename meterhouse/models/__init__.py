"""Models trained on trip data.

Each model first aggregates trips by zone, route or hour and iterates only over those aggregates, so
training costs a single scan regardless of the number of trips.
"""
