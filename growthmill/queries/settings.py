"""Default dates and model settings for the built-in queries."""

from datetime import date, datetime

from growthmill.functions.bgbb import Params

# The mart covers complete months between MART_START and AS_OF.
MART_START = date(2018, 1, 1)
AS_OF = date(2022, 3, 20)

# Timestamps of the incremental touch job's runs prior to the latest one.
TOUCH_RUN_TIMES = (datetime(2022, 1, 1), datetime(2022, 3, 1))

# UTC timestamp for audit table loads and freshness checks.
LOAD_TIME = datetime(2022, 3, 21)

# Earliest training cohort for the lifetime value model, and the cohort for detailed validation.
FIRST_COHORT = date(2020, 1, 1)
VALIDATION_COHORT = date(2020, 5, 1)

# Parameter estimates for the donor dataset in Fader, Hardie and Shang (2010).
PUBLISHED_PARAMS = Params(alpha=1.204, beta=0.750, gamma=0.657, delta=2.783)

# Placeholder project token for the profile sync destination.
PROFILE_TOKEN = "demo-token"
