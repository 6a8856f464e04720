"""Scalar expressions. All except password hashing run inside the JVM."""
