"""tessera: analytics jobs on Spark DataFrames.

Retail, chat-event, forecasting, learning-platform and vector workloads,
written as declarative DataFrame plans so Catalyst prunes, pushes down and
plans the shuffles.  See README.md for the job catalogue.
"""

__version__ = "0.1.0"
