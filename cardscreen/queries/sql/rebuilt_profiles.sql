$like(build_profiles, load_history=load_history_files,
      card_member=card_member_next, member_score=member_score_next)
