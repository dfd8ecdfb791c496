"""motionlab: motion-sensor analytics and activity classification on Spark.

Raw accelerometer and gyroscope logs from phones and watches are validated into
typed readings, joined to an activity dimension, profiled per axis, paired by
tick into six-channel samples, expanded with look-ahead and look-back samples,
turned into model examples, and used to train, tune and compare classifiers
that predict whether the wearer is eating.  Every step is a DataFrame job.
"""

__version__ = "0.1.0"
