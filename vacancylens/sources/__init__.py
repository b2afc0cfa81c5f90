"""Data readers and writers. A location can be any path or URI supported by Spark's file systems."""
