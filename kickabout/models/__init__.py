"""Jobs that train models on booking data.

They use the same calling convention as the jobs in ``plans``. Each job is deterministic and saves
its model and a table of evaluation metrics under ``target``.
"""
