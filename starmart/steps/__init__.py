"""Individual warehouse build steps, each run in isolation on the full raw table at ``source``.

A final table shows only the combined effect of its rules. These steps show the effect of a single
rule, which helps when debugging an unexpected value or before changing a rule.
"""
