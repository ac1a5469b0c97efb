"""Star-schema builds and the composite jobs that chain extract, load and build."""
