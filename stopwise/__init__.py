"""Vehicle-traffic counting and destination recommendation on Spark.

Vehicles report their position as ``;``-separated text lines
(``vehicle_id;coord_a;coord_b;tick;destination``).  This package turns
those lines into typed pings, keeps running counts of stops per vehicle,
destination, location and time slot, ranks the busiest destinations and
locations, fits a rank-1 alternating-least-squares model to the visit
history and recommends destinations a vehicle has not visited yet.

Every operator is a function from DataFrame to DataFrame, so the same code
serves batch tables and Structured Streaming input.

Layout:

* :mod:`stopwise.functions` - column expressions (parsing, stop test,
  time slots, seeded starting factors, arrival windows).
* :mod:`stopwise.operators` - DataFrame operators (pings, counts, rankings,
  data quality, saved visit matrix, ALS, recommendation, sketches).
* :mod:`stopwise.sources` - table readers with declared schemas, feed
  readers, sinks and the saved-model format.
* :mod:`stopwise.streaming` - checkpointed streaming jobs.
* :mod:`stopwise.plans` - ready-made jobs that read a folder of tables and
  return a result DataFrame.
"""

__version__ = "0.1.0"
