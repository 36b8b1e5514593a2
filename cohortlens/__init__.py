"""cohortlens: experiment metrics for a learning app, computed with Spark.

Learners are assigned a recommendation method; the app logs what they do; a
curriculum maps outcomes to the quizzes that assess them.  The library cleans
those loosely typed inputs and compares the methods: group size, retention,
engagement, click-through and outcome mastery, plus curriculum checks, data
quality reports, statistics, streaming maintenance and snapshot jobs.

Every function takes and returns Spark DataFrames; only the jobs in
``cohortlens.jobs`` and ``cohortlens.streaming`` trigger actions.
"""

__version__ = "0.1.0"
