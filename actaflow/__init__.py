"""actaflow: Spark jobs for a federal-gazette personnel bulletin.

The library turns an archive of ranked gazette articles into labelled,
cleaned and scored digest items, renders one bulletin per publication day,
splits bulletins into short posts for sending, and counts articles at each
stage of the capture chain to expose losses.  Everything is expressed with
the DataFrame API so that Catalyst plans it and the work spreads over the
cluster; see README.md.
"""
