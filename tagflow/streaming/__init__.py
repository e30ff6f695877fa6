"""Structured Streaming jobs that update tables incrementally as files arrive.

Every job takes a `checkpoint` folder and resumes from it on restart. It processes the available files and
returns, unless `every` sets a trigger interval (such as "5 minutes") to keep it running. No job uses a
watermark, because posts can reach the archive months late and none may be dropped.
"""
