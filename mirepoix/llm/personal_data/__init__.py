"""PII detection in text: generate candidate spans, score them with boosted trees and apply calibrated thresholds.

Everything here runs as SQL expressions in the JVM.
"""
