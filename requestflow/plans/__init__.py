"""Multi-step jobs: loads into the lake, the warehouse build, exports and the daily refresh."""
