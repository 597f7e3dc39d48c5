-- Each attempt once, with its corrected answer. Words are bracketed first, so the rules need no lookaround.
SELECT
    *,
    regexp_replace(answer_text, '^[\s\pZ\x0B\x85]+|[\s\pZ\x0B\x85]+$', '', 'g')
        .regexp_replace('[\pL\pN_]+', '⟦\0⟧', 'g')
        .regexp_replace('⟦(io|co|seo|seeo|cio)⟧', '⟦CEO⟧', 'gi')
        .regexp_replace('⟦c⟧ ⟦e⟧ ⟦o⟧|⟦c⟧\.⟦e⟧\.⟦o⟧', '⟦CEO⟧', 'gi')
        .regexp_replace('⟦see⟧ ⟦oh?⟧|⟦c⟧ ⟦o⟧|⟦ee?o⟧|^⟦o⟧$', '⟦CEO⟧', 'gi')
        .regexp_replace('⟦see⟧ (⟦y⟧''⟦all⟧|⟦e⟧ ⟦o⟧|⟦ya⟧|⟦you⟧)|⟦sea⟧ ⟦oh⟧', '⟦CEO⟧', 'gi')
        .regexp_replace('⟦(seafoo?|seaphone|see?fo)⟧|⟦c⟧ ⟦f⟧ ⟦o⟧|⟦c⟧\.⟦f⟧\.⟦o⟧|^⟦fo⟧$', '⟦CFO⟧', 'gi')
        .regexp_replace('⟦(ku|koo)⟧|⟦c⟧\.⟦o⟧\.⟦o⟧', '⟦COO⟧', 'gi')
        .regexp_replace('⟦ipl⟧', '⟦IPL⟧', 'gi')
        .regexp_replace('⟦ipo⟧|⟦i⟧ ⟦p⟧ ⟦o⟧|⟦i⟧\.⟦p⟧\.⟦o⟧', '⟦IPO⟧', 'gi')
        .regexp_replace('⟦sails⟧', 'sales', 'gi')
        .regexp_replace('⟦marketting⟧', 'marketing', 'gi')
        .regexp_replace('⟦opps⟧', 'ops', 'gi')
        .regexp_replace('⟦finanse⟧', 'finance', 'gi')
        .regexp_replace('⟦engineering⟧', 'engineering', 'gi')
        .regexp_replace('⟦technology⟧', 'technology', 'gi')
        .translate('⟦⟧', '') AS corrected
FROM (SELECT DISTINCT * EXCLUDE (frame_rms, frame_speech) FROM interview_attempts)
