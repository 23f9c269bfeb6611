"""Scalar column expressions evaluated in the JVM."""
