"""Standalone jobs for the individual steps of the master and trade builds.

Use them to debug a master or a month of facts by inspecting one step's output for the full input.
They call the same operators as the builds, so the logic stays in sync.
"""
