"""Collect, deliver, publish and analyse social-media posts by hashtag with Apache Spark."""
