"""End-to-end jobs that read their inputs, apply the operators and publish the result.

Every job publishes as its final step and never overwrites data, so an interrupted job is safe to rerun.
"""
