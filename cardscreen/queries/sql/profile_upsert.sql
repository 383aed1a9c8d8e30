WITH rebuilt AS ($like(rebuilt_profiles, load_history_files=load_history))
$like(refresh_profiles, rebuilt_profiles=rebuilt)
