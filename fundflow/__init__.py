"""fundflow: Spark jobs that clean and curate crowdfunding exports.

Donation and fundraiser CSV exports plus a folder of per-event fundraiser id
lists become an all-string raw layer, four curated tables (donation facts,
fundraiser dimension, fundraiser text, event membership) and a data-quality
report.  Every step is a DataFrame transformation, so Catalyst plans the work
and it scales out with the cluster.
"""

__version__ = "0.1.0"
